WITH ordered AS (
    SELECT msg_key, arrival, status, event_time,
        rank() OVER (PARTITION BY msg_key ORDER BY arrived_at, topic, partition_id, msg_offset)
            AS place
    FROM messages
    WHERE msg_key IS NOT NULL
)
SELECT msg_key, max(arrival) AS last_arrival, arg_max(status, place) AS last_status,
    max(arrival) FILTER (place = last_good) AS last_good_arrival,
    max(event_time) FILTER (place = last_good) AS last_event_time,
    count(*) FILTER (place > last_good) AS bad_since, count(*) AS messages
FROM (
    SELECT *, max(if(status = 'readable', place, 0)) OVER (PARTITION BY msg_key) AS last_good
    FROM ordered
)
GROUP BY msg_key
