SELECT raw_key AS k, count(*) AS num FROM message_sightings WHERE org_text IS NOT NULL GROUP BY k
