-- The last event per order_id in the whole log.
-- uses: orders_by_run
SELECT * EXCLUDE (run_no, source_event_id) FROM orders_by_run WHERE run_no = 2
