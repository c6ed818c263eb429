-- The input tables in decoded form. Trailing text and single quotes are handled only in their
-- plain cases: no brace in the trailing text, and no mix of both kinds of quotes.
WITH json_objects AS (
    SELECT *, list_filter(
        [payload, cut, replace(cut, '''', '"')],
        lambda t: json_valid(t) AND regexp_matches(t, '^[ \t\r\n]*\{')
    )[1] AS doc
    FROM (SELECT *, regexp_extract(payload, '(?s)^.*\}') AS cut FROM capture_messages)
),
json_fields AS (
    SELECT *,
        field_values[list_position(field_names, 'cameraId')] AS device_json,
        field_values[list_position(field_names, 'captureTime')] AS time_json,
        field_values[list_position(field_names, 'orgIds')] AS orgs_json,
        field_values[list_position(field_names, 'captureFaces')] ->> '$' AS faces_text
    FROM (
        -- Reversed, so that the last of a repeated field is found first.
        SELECT *,
            list_reverse(json_keys(doc)) AS field_names,
            list_reverse(json_extract(doc, '$.*')) AS field_values
        FROM json_objects
    )
),
headers AS (
    SELECT *,
        CASE WHEN device_json IS NULL THEN '' ELSE device_json ->> '$' END AS device_id,
        CASE WHEN time_json IS NULL THEN '0' ELSE time_json ->> '$' END AS event_time,
        CASE WHEN orgs_json IS NULL THEN '' ELSE orgs_json ->> '$' END AS org_text,
        CASE json_type(faces_json)
            WHEN 'ARRAY' THEN json_extract(faces_json, '$[*]')
            WHEN 'OBJECT' THEN [faces_json]
        END AS faces,
        faces_text IS NULL OR coalesce(
            len(list_filter(faces, lambda f: json_type(f) NOT IN ('OBJECT', 'NULL'))) = 0, false
        ) AS faces_ok
    FROM (SELECT *, TRY_CAST(faces_text AS JSON) AS faces_json FROM json_fields)
),
statuses AS (
    SELECT *,
        CASE
            WHEN trim(coalesce(payload, ''), E' \t\r\n') IN ('', 'null') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN device_id IS NULL OR event_time IS NULL THEN 'null_header'
            WHEN NOT faces_ok THEN 'bad_array'
            ELSE 'readable'
        END AS status,
        CASE
            WHEN regexp_full_match(event_time, '[+-]?[0-9]+')
                AND abs(TRY_CAST(event_time AS DOUBLE)) < 9e12
            THEN TRY_CAST(event_time AS BIGINT)
        END AS seconds,
        list_transform(faces, lambda f: list_reverse(json_extract(f, '$.*'))[
            list_position(list_reverse(json_keys(f)), 'vids')
        ]) AS vids_json
    FROM headers
),
messages AS (
    SELECT *,
        coalesce(flatten(id_lists), []) AS ids,
        DATE '1970-01-01' + (capture_time // 86400)::INT AS capture_date
    FROM (
        SELECT *,
            list_transform(vids_json, lambda v: list_transform(
                json_extract(v, '$[*]'), lambda id: coalesce(id ->> '$', 'null')
            )) AS id_lists,
            CASE
                WHEN status = 'readable' AND seconds BETWEEN 946684800 AND 4102444799 THEN seconds
            END AS capture_time,
            floor(epoch(arrived_at))::BIGINT AS arrival,
            arrived_at::DATE AS arrival_date
        FROM statuses
    )
),
message_sightings AS (
    SELECT *,
        concat_ws(E'\t', entity_id, device_id, org_text, event_time) AS raw_key,
        concat_ws(E'\t', entity_id, device_id, month_day) AS day_key
    FROM (
        SELECT topic, partition_id, msg_offset, arrival, arrival_date, device_id, event_time,
            org_text, seconds, capture_time, capture_date, unnest(ids) AS entity_id,
            DATE '1970-01-01' + floor(seconds / 86400)::INT AS stated_date,
            printf('%02d%02d', month(stated_date), day(stated_date)) AS month_day
        FROM messages
        WHERE status = 'readable'
    )
),
archive AS (
    SELECT capture_id, coalesce(camera_id, '') AS device_id, capture_time, org_ids,
        CASE WHEN capture_time BETWEEN 946684800 AND 4102444799
            THEN DATE '1970-01-01' + (capture_time // 86400)::INT
        END AS capture_date,
        list_transform(
            capture_faces, lambda f: list_transform(f.vids, lambda id: coalesce(id, 'null'))
        ) AS id_lists,
        coalesce(flatten(id_lists), []) AS ids
    FROM capture_archive
),
archive_sightings AS (
    SELECT capture_id, device_id, capture_time, capture_date, unnest(ids) AS entity_id FROM archive
),
commits AS (
    SELECT *,
        CASE WHEN regexp_full_match(offset_text, '[+-]?[0-9]+')
            THEN TRY_CAST(offset_text AS BIGINT)
        END AS saved_offset
    FROM offset_commits
),
saved AS (
    SELECT * FROM commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY group_id, topic, partition_id)
),
held AS (
    SELECT topic, partition_id, min(msg_offset) AS log_start, max(msg_offset) + 1 AS log_end
    FROM capture_messages
    GROUP BY ALL
),
positions AS (SELECT DISTINCT * FROM capture_messages)
