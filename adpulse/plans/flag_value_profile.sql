-- Rows per load day and raw logged decision text.
SELECT etl_date, accepted, CAST(count(*) AS BIGINT) AS rows, coalesce(accepted IN ('true', 'false'), false) AS valid
FROM targeting_decisions GROUP BY 1, 2
