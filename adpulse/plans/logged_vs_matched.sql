-- Per offer: agreement of the logged 'true'/'false' with the persona-list match.
WITH m AS (
  SELECT offer_id, accepted,
         coalesce(list_has_any(regexp_extract_all(offer_persona, '[0-9]+'), regexp_extract_all(device_persona, '[0-9]+')), false) AS is_match
  FROM targeting_decisions WHERE accepted IN ('true', 'false')
)
SELECT offer_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_match = (accepted = 'true')) AS BIGINT) AS agree,
       CAST(count(*) FILTER (WHERE accepted = 'true') AS BIGINT) AS logged_true,
       CAST(count(*) FILTER (WHERE is_match) AS BIGINT) AS matched,
       count(*) FILTER (WHERE is_match = (accepted = 'true')) / count(*) AS agreement
FROM m GROUP BY 1
