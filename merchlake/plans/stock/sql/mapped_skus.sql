-- Live SKUs in a live group.
SELECT * FROM sku_ro WHERE deleted_at IS NULL AND sku_group_id IS NOT NULL AND group_deleted_at IS NULL
