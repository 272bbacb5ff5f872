, s1 AS (SELECT category_id, user_id, min(ts) AS t1 FROM clean WHERE behavior = 'pv' GROUP BY ALL),
s2 AS (
  SELECT c.category_id, c.user_id, min(c.ts) AS t2 FROM clean c JOIN s1 USING (category_id, user_id)
  WHERE c.behavior IN ('fav', 'cart') AND c.ts >= s1.t1 GROUP BY ALL
),
s3 AS (
  SELECT c.category_id, c.user_id, min(c.ts) AS t3 FROM clean c JOIN s2 USING (category_id, user_id)
  WHERE c.behavior = 'buy' AND c.ts >= s2.t2 GROUP BY ALL
),
cats AS (SELECT DISTINCT category_id FROM clean),
n AS (
  SELECT category_id,
         (SELECT count(*) FROM s1 WHERE s1.category_id = cats.category_id) AS n1,
         (SELECT count(*) FROM s2 WHERE s2.category_id = cats.category_id) AS n2,
         (SELECT count(*) FROM s3 WHERE s3.category_id = cats.category_id) AS n3
  FROM cats
)
SELECT category_id, n1::BIGINT AS n_step1, n2::BIGINT AS n_step2, n3::BIGINT AS n_step3,
       (n2 / NULLIF(n1, 0))::DOUBLE AS rate_1_2, (n3 / NULLIF(n2, 0))::DOUBLE AS rate_2_3,
       (n3 / NULLIF(n1, 0))::DOUBLE AS rate_1_3
FROM n
