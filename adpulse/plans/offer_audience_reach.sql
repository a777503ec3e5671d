-- Devices that share a persona with each offer, and those of them that have been shown it.
WITH d AS (SELECT DISTINCT udid, unnest(regexp_extract_all(device_persona, '[0-9]+')) AS persona FROM targeting_decisions WHERE udid IS NOT NULL),
o AS (SELECT DISTINCT offer_id, unnest(regexp_extract_all(personas, '[0-9]+')) AS persona FROM offers),
a AS (SELECT DISTINCT offer_id, udid FROM o JOIN d USING (persona)),
s AS (SELECT offer_id, count(*) AS shown FROM a SEMI JOIN ad_views v ON v.udid = a.udid AND v.offer_id = a.offer_id GROUP BY 1),
c AS (SELECT offer_id, count(*) AS audience FROM a GROUP BY 1)
SELECT o.offer_id, coalesce(audience, 0) AS audience,
       coalesce(audience, 0) / nullif((SELECT count(DISTINCT udid) FROM targeting_decisions), 0) AS audience_share,
       coalesce(shown, 0) AS shown, coalesce(shown, 0) / nullif(audience, 0) AS shown_share
FROM (SELECT DISTINCT offer_id FROM o) o LEFT JOIN c USING (offer_id) LEFT JOIN s USING (offer_id)
