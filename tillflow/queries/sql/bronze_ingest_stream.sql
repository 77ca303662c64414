-- The log after ingestion.
-- uses: ingested_log
SELECT * EXCLUDE (doc) FROM ingested_log
