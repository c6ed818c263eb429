WITH RECURSIVE covers AS (
    SELECT org_id, org_id AS named FROM org_units
    UNION
    SELECT c.org_id, u.org_id FROM covers c JOIN org_units u ON u.parent_org_id = c.named
),
totals AS (
    SELECT org_id, count(*) AS captures, sum(len(ids))::BIGINT AS sightings,
        len(list_distinct(flatten(list(ids)))) AS entities
    FROM (
        SELECT DISTINCT org_id, capture_id, ids
        FROM (SELECT capture_id, ids, unnest(org_ids) AS named FROM archive)
        JOIN covers USING (named)
    )
    GROUP BY org_id
)
SELECT org_id, units, coalesce(captures, 0) AS captures, coalesce(sightings, 0) AS sightings,
    coalesce(entities, 0) AS entities
FROM (SELECT org_id, count(*) AS units FROM covers GROUP BY org_id) LEFT JOIN totals USING (org_id)
