WITH queue AS (
    SELECT topic, partition_id, epoch_us(arrived_at) AS micros,
        row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS place,
        unnest(['raw', 'day']) AS job, unnest([500, 5]) AS cap, unnest([10000000, 10000]) AS width
    FROM positions
),
seated AS (
    SELECT *, micros // width AS arrival_slot,
        (place + max(micros // width * cap - place)
            OVER (PARTITION BY job, topic, partition_id ORDER BY place)) // cap AS slot
    FROM queue
)
SELECT job, topic, partition_id, count(*) AS messages, count(DISTINCT slot) AS batches,
    count(*) FILTER (slot > arrival_slot) AS delayed_messages, max(slot - arrival_slot) AS max_wait
FROM seated
GROUP BY ALL
