WITH own AS (SELECT * FROM saved WHERE group_id = 'raw_counter')
SELECT raw_key AS k, count(*) AS num
FROM message_sightings LEFT JOIN own USING (topic, partition_id)
WHERE org_text IS NOT NULL AND (msg_offset >= saved_offset OR topic NOT IN (SELECT topic FROM own))
GROUP BY k
