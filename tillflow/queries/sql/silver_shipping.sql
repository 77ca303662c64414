-- The last event per shipment_id in the whole log.
-- uses: shipping_by_run
SELECT * EXCLUDE (run_no, source_event_id) FROM shipping_by_run WHERE run_no = 2
