-- The ten products that sold the most units.
-- uses: top_selling_products
SELECT sales_rank::INTEGER AS row_no, * EXCLUDE (sales_rank) FROM top_selling_products WHERE sales_rank <= 10
