WITH RECURSIVE faces AS (
    SELECT list_filter(face, lambda id: id NOT IN ('null', '')) AS ids
    FROM (
        SELECT unnest(id_lists) AS face FROM archive
        UNION ALL
        SELECT unnest(id_lists) FROM messages WHERE status = 'readable'
    )
),
stars AS (SELECT DISTINCT ids[1] AS a, unnest(ids) AS b FROM faces),
links AS MATERIALIZED (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
doomed AS (
    SELECT entity_id FROM erasure_requests WHERE entity_id NOT IN ('null', '')
    UNION
    SELECT b FROM doomed JOIN links ON a = entity_id
),
counted AS (
    SELECT capture_date, device_id, entity_id AS id FROM archive_sightings
    UNION ALL
    SELECT capture_date, device_id, entity_id FROM message_sightings
)
SELECT capture_date, device_id, if(erased, '', id) AS entity_id, erased, count(*) AS num
FROM (SELECT *, id IN (SELECT entity_id FROM doomed) AS erased FROM counted)
WHERE capture_date IS NOT NULL
GROUP BY ALL
