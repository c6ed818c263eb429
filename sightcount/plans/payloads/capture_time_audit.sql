SELECT device_id,
    CASE
        WHEN time_json IS NULL THEN 'absent'
        WHEN NOT regexp_full_match(event_time, '[+-]?[0-9]+') THEN 'not_integer'
        WHEN seconds BETWEEN 946684800 AND 4102444799 THEN 'seconds'
        WHEN seconds BETWEEN 946684800000 AND 4102444799999 THEN 'millis'
        ELSE 'out_of_range'
    END AS time_form,
    count(*) AS messages, sum(len(ids))::BIGINT AS sightings, min(event_time) AS example
FROM messages
WHERE status = 'readable'
GROUP BY ALL
