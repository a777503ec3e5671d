-- Persona-list match of every 2.0 decision row and its agreement with the logged flag.
WITH m AS (
  SELECT avi, udid, offer_id, accepted,
         coalesce(list_has_any(regexp_extract_all(offer_persona, '[0-9]+'), regexp_extract_all(device_persona, '[0-9]+')), false) AS is_match
  FROM targeting_decisions
)
SELECT avi, udid, offer_id, accepted, is_match, is_match = (accepted = 'true') AS agrees FROM m
