"""Fulfilment: warehouse orders, deliveries and the SKU dashboard."""
