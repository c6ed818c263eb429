WITH slots AS (
    SELECT job, topic, partition_id, cap, floor(epoch_us(arrived_at) / slot_micros) AS slot,
        count(*) AS arrivals
    FROM positions, (VALUES ('raw', 10000000, 500), ('day', 10000, 5)) paces(job, slot_micros, cap)
    GROUP BY ALL
)
SELECT job, topic, partition_id, cap, count(*) AS busy_slots,
    count(*) FILTER (arrivals > cap) AS overfull_slots, max(arrivals) AS needed_cap
FROM slots
GROUP BY job, topic, partition_id, cap
