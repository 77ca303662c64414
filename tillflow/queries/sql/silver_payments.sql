-- The last event per payment_id in the whole log.
-- uses: payments_by_run
SELECT * EXCLUDE (run_no, source_event_id) FROM payments_by_run WHERE run_no = 2
