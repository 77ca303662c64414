-- The top-level fields of each object. Of a repeated name the last counts.
-- uses: documents
SELECT source, doc, name, value AS text,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS json_type
FROM (
    SELECT source, doc, unnest(names) AS name, unnest(text ->> '$.*') AS value, unnest(json_type(text, '$.*')) AS type,
           unnest([list_contains(names[place + 1:], key) FOR key, place IN names]) AS is_repeated_later
    FROM (SELECT *, json_keys(CASE WHEN fault IS NULL THEN text END) AS names FROM documents WHERE fault IS NULL)
)
WHERE NOT is_repeated_later
