-- Every valid 2.0 decision x request-line row per offer, user type and persona-list decision.
WITH d AS (
  SELECT avi, offer_id,
         CASE WHEN coalesce(list_has_any(regexp_extract_all(offer_persona, '[0-9]+'),
                                         regexp_extract_all(device_persona, '[0-9]+')), false)
              THEN 'accepted' ELSE 'rejected' END AS accepted
  FROM targeting_decisions
  WHERE publisher_app_id <> '' AND offer_persona <> ''
)
SELECT d.offer_id, CASE WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.new') THEN 'new'
              WHEN regexp_full_match(lower(r.exp_label), '.*offerwall.old') THEN 'old'
              ELSE 'unknown' END AS user_type, d.accepted, CAST(count(*) AS BIGINT) AS freq
FROM d JOIN ad_requests r ON d.avi = r.tracking_id
GROUP BY 1, 2, 3
