-- Rows, distinct rows and repeated rows of each log table.
SELECT 'ad_requests' AS source_table, CAST((SELECT count(*) FROM ad_requests) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM ad_requests)) AS BIGINT) AS distinct_rows,
       CAST((SELECT count(*) FROM ad_requests) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_requests)) AS BIGINT) AS repeated_rows
UNION ALL
SELECT 'targeting_decisions', (SELECT count(*) FROM targeting_decisions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM targeting_decisions)),
       (SELECT count(*) FROM targeting_decisions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM targeting_decisions))
UNION ALL
SELECT 'persona_decisions', (SELECT count(*) FROM persona_decisions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM persona_decisions)),
       (SELECT count(*) FROM persona_decisions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM persona_decisions))
UNION ALL
SELECT 'ad_views', (SELECT count(*) FROM ad_views),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_views)),
       (SELECT count(*) FROM ad_views) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_views))
UNION ALL
SELECT 'ad_actions', (SELECT count(*) FROM ad_actions),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_actions)),
       (SELECT count(*) FROM ad_actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ad_actions))
