-- Rows per table and UTC event day, with late arrivals and the largest delay in days.
WITH e AS (
  SELECT 'ad_views' AS source_table, CAST(time AS DATE) AS event_day, day FROM ad_views
  UNION ALL
  SELECT 'ad_actions', CAST(time AS DATE), day FROM ad_actions
)
SELECT source_table, event_day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE day > event_day) AS BIGINT) AS late_rows,
       CAST(coalesce(max(day - event_day) FILTER (WHERE day > event_day), 0) AS INTEGER) AS max_delay_days
FROM e GROUP BY 1, 2
