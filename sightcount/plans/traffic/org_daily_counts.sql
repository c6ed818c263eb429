WITH named AS (
    SELECT device_id, capture_date, ids, list_distinct(list_filter(
        if(json_type(orgs_json) = 'ARRAY', orgs_json ->> '$[*]', string_split(org_text, ',')),
        lambda org: org <> ''
    )) AS orgs
    FROM messages
    WHERE capture_date IS NOT NULL
),
per_org AS (SELECT *, unnest(if(len(orgs) > 0, orgs, [''])) AS org_id FROM named)
SELECT org_id, capture_date, org_name, count(*) AS sightings, count(DISTINCT entity_id) AS entities,
    count(DISTINCT device_id) AS devices
FROM (SELECT *, unnest(ids) AS entity_id FROM per_org) LEFT JOIN org_units USING (org_id)
GROUP BY ALL
