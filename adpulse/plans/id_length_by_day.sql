-- Publisher user id length profile per conversion day.
SELECT day, CAST(length(publisher_user_id) AS INTEGER) AS id_length,
       CAST(count(DISTINCT publisher_user_id) AS BIGINT) AS distinct_userid,
       CAST(count(*) AS BIGINT) AS count_star,
       ((200 * count(DISTINCT publisher_user_id) + count(*)) // (2 * count(*))) / 100 AS pct_unique
FROM ad_actions GROUP BY 1, 2
