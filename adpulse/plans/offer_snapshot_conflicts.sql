-- Offers listed more than once, with their number of distinct rule sets.
SELECT offer_id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT gender, age, income, personas FROM offers o2 WHERE o2.offer_id = o.offer_id)) AS BIGINT) AS rule_sets,
       (SELECT count(*) FROM (SELECT DISTINCT gender, age, income, personas FROM offers o2 WHERE o2.offer_id = o.offer_id)) > 1 AS conflicting
FROM offers o GROUP BY offer_id HAVING count(*) > 1
