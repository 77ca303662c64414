-- Ordered products, ranked by units.
-- uses: fact_orders, dim_products
SELECT product_id, product_name, sum(quantity)::BIGINT AS units_sold, sum(total_amount)::DECIMAL(22, 2) AS gross_sales,
       row_number() OVER (ORDER BY sum(quantity) DESC, product_id) AS sales_rank
FROM fact_orders JOIN dim_products USING (product_id)
GROUP BY product_id, product_name
