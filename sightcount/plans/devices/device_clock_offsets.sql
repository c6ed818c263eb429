SELECT device_id, arrival_date, count(*) AS messages, min(arrival - capture_time) AS min_delay,
    list_sort(list(arrival - capture_time))[(count(*) + 1) // 2] AS median_delay,
    count(*) FILTER (capture_date <> arrival_date) AS other_day_messages,
    CASE WHEN median_delay < -60 THEN 'ahead' WHEN median_delay > 60 THEN 'behind' ELSE 'ok'
    END AS verdict
FROM messages
WHERE capture_date IS NOT NULL
GROUP BY device_id, arrival_date
