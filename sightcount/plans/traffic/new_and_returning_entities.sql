WITH seen AS (
    SELECT device_id, entity_id, list(DISTINCT capture_date) AS dates
    FROM archive_sightings
    WHERE capture_date IS NOT NULL AND entity_id NOT IN ('null', '')
    GROUP BY ALL
)
SELECT device_id, capture_date, count(*) AS entities,
    count(*) FILTER (capture_date = first_date) AS new_entities,
    count(*) FILTER (capture_date > first_date) AS returning_entities,
    count(*) FILTER (capture_date = first_date AND second_date - first_date <= 7)
        AS back_within_week
FROM (
    SELECT device_id, unnest(dates) AS capture_date, list_sort(dates)[1] AS first_date,
        list_sort(dates)[2] AS second_date
    FROM seen
)
GROUP BY ALL
