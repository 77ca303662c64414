-- Each declared field of each object: its value as text if it fits, and the first rule it breaks.
-- The fields of dead letters are repaired first.
-- uses: documents, declared_fields, document_fields
WITH given AS (
    SELECT documents.source, documents.doc, declared_fields.*, found.json_type, found.text,
           regexp_full_match(found.text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_numeric,
           documents.source = 'letter' AND found.json_type = 'string' AS repairable
    FROM documents JOIN declared_fields USING (topic) LEFT JOIN document_fields AS found USING (source, doc, name)
    WHERE fault IS NULL
), mended AS (
    SELECT * REPLACE (
               CASE WHEN repairable AND choices IS NOT NULL
                    THEN translate(trim(text, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                    ELSE text END AS text,
               CASE WHEN NOT repairable OR kind NOT IN ('int', 'money', 'boolean') THEN json_type
                    WHEN is_numeric THEN 'number'
                    WHEN text IN ('true', 'false') THEN 'boolean'
                    ELSE json_type END AS json_type),
           text AS given_text, json_type AS given_type, CASE WHEN is_numeric THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM given
)
SELECT source, doc, name, is_own, text != given_text OR json_type != given_type AS is_repaired,
       CASE WHEN kind = 'text' THEN text
            WHEN kind = 'boolean' AND text IN ('true', 'false') THEN text
            WHEN kind = 'int' AND number = floor(number) THEN TRY_CAST(number AS INTEGER)::VARCHAR
            WHEN kind = 'money' AND is_numeric
                THEN TRY_CAST(TRY_CAST(text AS DECIMAL(38, 2)) AS DECIMAL(12, 2))::VARCHAR
            WHEN kind = 'uuid' AND regexp_full_match(text, '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
                THEN lower(text)
            WHEN kind = 'date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN TRY_CAST(text AS DATE)::VARCHAR
            WHEN kind = 'time'
                AND regexp_full_match(text,
                    '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                THEN (TRY_CAST(regexp_extract(text, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) - coalesce(
                    TRY_CAST(ltrim(regexp_extract(text, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY
                ))::VARCHAR
       END AS value,
       value IS NULL AND text IS NOT NULL AND NOT (text = '' AND is_own AND kind IN ('date', 'time')) AS is_unfit,
       CASE WHEN json_type IS NULL THEN CASE WHEN NOT optional THEN 'required' END
            WHEN json_type = 'null' AND name IN ('shipped_timestamp', 'delivered_timestamp') THEN NULL
            WHEN json_type !=
                CASE WHEN kind IN ('int', 'money') THEN 'number' WHEN kind = 'boolean' THEN kind ELSE 'string' END
                THEN 'type'
            WHEN kind = 'int' AND number != floor(number) THEN 'type'
            WHEN NOT list_contains(choices, text) THEN 'enum'
            WHEN number < minimum THEN 'minimum'
            WHEN is_unfit THEN 'format' END AS rule
FROM mended
