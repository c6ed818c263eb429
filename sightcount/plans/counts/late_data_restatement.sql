WITH added AS (
    SELECT device_id, capture_date, arrival_date, count(*) AS added
    FROM message_sightings
    WHERE capture_date IS NOT NULL
    GROUP BY ALL
)
SELECT a.device_id, a.capture_date, a.arrival_date,
    (count(*) FILTER (b.arrival_date > b.capture_date))::INT AS revision,
    (sum(b.added) - a.added)::BIGINT AS old_total, a.added, sum(b.added)::BIGINT AS new_total
FROM added a JOIN added b USING (device_id, capture_date)
WHERE a.arrival_date > a.capture_date AND b.arrival_date <= a.arrival_date
GROUP BY a.device_id, a.capture_date, a.arrival_date, a.added
