WITH judged AS (
    SELECT DISTINCT job, topic, partition_id, msg_offset,
        status IN ('null_header', 'bad_array') OR status = 'readable' AND (
            len(list_filter(faces, lambda f: json_type(f) = 'NULL')) > 0
            OR len(list_filter(vids_json, lambda v: json_type(v) NOT IN ('NULL', 'ARRAY'))) > 0
            OR job = 'raw' AND org_text IS NULL
            OR job = 'day' AND seconds IS NULL AND faces IS NOT NULL
        ) AS fatal
    FROM (SELECT *, unnest(['raw', 'day']) AS job FROM messages)
)
SELECT job, topic, partition_id, count(*) FILTER (fatal) AS fatal_messages, first_fatal_offset,
    count(*) FILTER (msg_offset >= first_fatal_offset) AS blocked_messages
FROM (
    SELECT *,
        min(msg_offset) FILTER (fatal) OVER (PARTITION BY job, topic, partition_id)
            AS first_fatal_offset
    FROM judged
)
GROUP BY job, topic, partition_id, first_fatal_offset
