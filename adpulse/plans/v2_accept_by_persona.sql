-- Logged 'true' / 'false' rows per distinct device persona id of each 2.0 decision row.
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, accepted, regexp_extract_all(device_persona, '[0-9]+') AS ids
  FROM targeting_decisions
), ex AS (
  SELECT DISTINCT rid, accepted, CAST(unnest(ids) AS INTEGER) AS persona_id FROM rows_
)
SELECT persona_id,
       CAST(count(*) FILTER (WHERE accepted = 'true') AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE accepted = 'false') AS BIGINT) AS rejected,
       count(*) FILTER (WHERE accepted = 'true') / count(*) FILTER (WHERE accepted IN ('true','false')) AS accept_ratio
FROM ex GROUP BY persona_id
HAVING count(*) FILTER (WHERE accepted IN ('true','false')) > 0
