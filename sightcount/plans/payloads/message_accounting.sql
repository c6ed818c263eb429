SELECT job, topic, arrival_date,
    CASE
        WHEN status IN ('blank', 'malformed', 'null_header') THEN status
        WHEN job = 'raw' AND org_text IS NULL THEN 'null_header'
        WHEN status = 'bad_array' THEN status
        WHEN job = 'day' AND faces IS NOT NULL AND seconds IS NULL THEN 'bad_time'
        WHEN len(ids) = 0 THEN 'no_sightings'
        ELSE 'counted'
    END AS outcome,
    count(*) AS messages,
    sum(CASE WHEN faces_ok THEN len(ids) ELSE 0 END)::BIGINT AS sightings
FROM messages, (VALUES ('raw'), ('day')) jobs(job)
GROUP BY ALL
