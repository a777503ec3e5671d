-- Publisher user id length profile of 2026-03-10 conversions, longest first.
SELECT CAST(length(publisher_user_id) AS INTEGER) AS id_length,
       CAST(count(DISTINCT publisher_user_id) AS BIGINT) AS distinct_userid,
       CAST(count(*) AS BIGINT) AS count_star,
       ((200 * count(DISTINCT publisher_user_id) + count(*)) // (2 * count(*))) / 100 AS pct_unique
FROM ad_actions WHERE day = DATE '2026-03-10'
GROUP BY 1 ORDER BY 1 DESC NULLS LAST
