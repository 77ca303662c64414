-- The dead letters with their times in UTC, and a key for each one's document.
SELECT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp),
       concat_ws('/', 'letter', source_topic, sha256(payload)) AS doc
FROM dead_letters
