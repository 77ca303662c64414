-- The staged stock readings that name a product, a warehouse and a level.
-- uses: staged_inventory
SELECT * FROM staged_inventory WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_level IS NOT NULL
