-- Devices with at least two distinct non-null ratings.
SELECT udid, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT ratings) AS BIGINT) AS distinct_ratings
FROM device_ratings GROUP BY udid HAVING count(DISTINCT ratings) >= 2
