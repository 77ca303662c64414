-- One row per object, with a map of the values that fit and a summary of what is wrong with it.
-- uses: field_values
SELECT source, doc, map_from_entries(list((name, value))) AS v, count(rule) = 0 AS is_valid,
       string_agg(name, ',' ORDER BY name) FILTER (is_unfit AND is_own) AS bad_fields,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (is_repaired), '') AS repaired_fields
FROM field_values
GROUP BY ALL
