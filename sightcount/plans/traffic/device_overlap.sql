WITH seen AS (
    SELECT device_id, entity_id, count(*) OVER (PARTITION BY device_id) AS entities
    FROM archive_sightings
    WHERE device_id <> '' AND entity_id NOT IN ('null', '')
    GROUP BY device_id, entity_id
)
SELECT a.device_id AS device_a, b.device_id AS device_b, a.entities AS entities_a,
    b.entities AS entities_b, count(*) AS shared,
    shared / (entities_a + entities_b - shared) AS similarity
FROM seen a JOIN seen b ON a.entity_id = b.entity_id AND a.device_id < b.device_id
GROUP BY device_a, device_b, entities_a, entities_b
HAVING 10 * shared >= entities_a + entities_b - shared
