-- The standing dim_products after both runs, without its surrogate keys, whose values are open.
-- uses: dim_products_written
WITH written AS (
    SELECT * EXCLUDE (run_no),
           if(min(run_no) OVER (PARTITION BY product_id) = 1,
               TIMESTAMP '2024-02-12 00:00:00', TIMESTAMP '2024-02-26 18:15:00')
               AS created_at,
           if(run_no = 1, TIMESTAMP '2024-02-12 00:00:00', TIMESTAMP '2024-02-26 18:15:00') AS updated_at
    FROM dim_products_written
    QUALIFY run_no = max(run_no) OVER (PARTITION BY product_id)
), kept AS (
    SELECT * EXCLUDE (product_sk)
             REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at)
    FROM stored_products
)
SELECT written.* REPLACE (coalesce(kept.created_at, written.created_at) AS created_at)
FROM written LEFT JOIN kept USING (product_id)
UNION ALL BY NAME SELECT * FROM kept ANTI JOIN written USING (product_id)
