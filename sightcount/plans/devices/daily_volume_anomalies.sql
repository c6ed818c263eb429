WITH days AS (
    SELECT device_id, capture_date, sum(len(ids))::BIGINT AS num
    FROM archive
    WHERE capture_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.device_id, d.capture_date, d.num, median(e.num)::DOUBLE AS baseline,
    CASE WHEN d.num > 3 * baseline THEN 'spike' WHEN 3 * d.num < baseline THEN 'drop' END
        AS direction
FROM days d JOIN days e USING (device_id)
WHERE d.capture_date - e.capture_date IN (7, 14, 21, 28)
GROUP BY d.device_id, d.capture_date, d.num
HAVING count(*) >= 3 AND abs(d.num - baseline) >= 10 AND direction IS NOT NULL
