SELECT device_id, count(org_text) AS raw_num, count(seconds) AS day_num,
    raw_num - day_num AS difference
FROM message_sightings
GROUP BY device_id
HAVING raw_num + day_num > 0
