-- Share of 2.0 decision rows per load day whose request id is in the request log.
WITH m AS (
  SELECT d.etl_date, EXISTS (SELECT 1 FROM ad_requests r WHERE r.tracking_id = d.avi) AS matched
  FROM targeting_decisions d
)
SELECT etl_date, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched_rows,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS unmatched_rows,
       count(*) FILTER (WHERE matched) / count(*) AS coverage
FROM m GROUP BY 1
