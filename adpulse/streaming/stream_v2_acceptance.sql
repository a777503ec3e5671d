-- Logged 'true' / 'false' rows with a request id per load day and offer.
SELECT etl_date, offer_id,
       CAST(count(*) FILTER (WHERE accepted = 'true' AND avi IS NOT NULL) AS BIGINT) AS accepted_requests,
       CAST(count(*) FILTER (WHERE accepted = 'false' AND avi IS NOT NULL) AS BIGINT) AS rejected_requests,
       count(*) FILTER (WHERE accepted = 'true' AND avi IS NOT NULL)
         / nullif(count(*) FILTER (WHERE accepted IN ('true', 'false') AND avi IS NOT NULL), 0) AS accepted_ratio
FROM targeting_decisions WHERE accepted IN ('true', 'false')
GROUP BY 1, 2
