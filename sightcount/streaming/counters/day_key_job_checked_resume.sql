WITH usable AS (
    SELECT * FROM saved JOIN held USING (topic, partition_id)
    WHERE group_id = 'day_counter' AND saved_offset BETWEEN log_start AND log_end
)
SELECT day_key AS k, count(*) AS num
FROM message_sightings LEFT JOIN usable USING (topic, partition_id)
WHERE seconds IS NOT NULL AND (saved_offset IS NULL OR msg_offset >= saved_offset)
GROUP BY k
