SELECT day_key AS k, count(DISTINCT (entity_id, device_id)) AS pairs,
    count(DISTINCT year(stated_date)) AS year_count, min(year(stated_date))::INT AS first_year,
    max(year(stated_date))::INT AS last_year, count(*) AS num
FROM message_sightings
WHERE seconds IS NOT NULL
GROUP BY k
HAVING pairs > 1 OR year_count > 1
