SELECT device_id, capture_date, count(*) AS captures,
    sum(coalesce(len(id_lists), 0))::BIGINT AS faces,
    sum(coalesce(len(list_filter(id_lists, lambda l: len(l) > 0)), 0))::BIGINT AS identified_faces,
    sum(len(ids))::BIGINT AS sightings, len(list_distinct(flatten(list(ids)))) AS entities
FROM (
    SELECT device_id, capture_date, id_lists, ids FROM archive
    UNION ALL
    SELECT device_id, capture_date, id_lists, ids FROM messages
)
WHERE capture_date IS NOT NULL
GROUP BY device_id, capture_date
