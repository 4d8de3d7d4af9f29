"""Kits and their components: work orders, lookups, inferred sales and multi-level bills of materials."""
