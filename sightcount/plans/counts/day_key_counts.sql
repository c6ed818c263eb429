SELECT day_key AS k, count(*) AS num FROM message_sightings WHERE seconds IS NOT NULL GROUP BY k
