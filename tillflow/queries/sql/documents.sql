-- Every JSON text of the three sources, with the fault that keeps it from being an object.
-- DuckDB's parser allows NaN, infinities and trailing commas, so those are looked for outside of strings.
-- uses: raw_log, messages, letters
SELECT source, doc, topic, text,
       CASE WHEN bad_bytes THEN 'utf8'
            WHEN text IS NULL OR NOT json_valid(text) THEN 'json'
            WHEN regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN 'json'
            WHEN NOT regexp_matches(text, '^\s*\{') THEN 'object' END AS fault
FROM (
    SELECT 'log' AS source, doc, topic_name AS topic, payload AS text, false AS bad_bytes FROM raw_log
    UNION ALL SELECT 'message', doc, topic, text, text IS NULL AND msg_value IS NOT NULL FROM messages
    UNION ALL SELECT DISTINCT 'letter', doc, source_topic, payload, false FROM letters
)
