, lv AS (
  SELECT 'user' AS key_level, user_id AS k1, 0 AS k2, behavior, ts FROM clean
  UNION ALL SELECT 'user_category', user_id, category_id, behavior, ts FROM clean
  UNION ALL SELECT 'user_item', user_id, item_id, behavior, ts FROM clean
),
s1 AS (SELECT key_level, k1, k2, min(ts) AS t1 FROM lv WHERE behavior = 'pv' GROUP BY ALL),
s2 AS (
  SELECT lv.key_level, lv.k1, lv.k2, min(lv.ts) AS t2
  FROM lv JOIN s1 USING (key_level, k1, k2)
  WHERE lv.behavior IN ('fav', 'cart') AND lv.ts >= s1.t1 GROUP BY ALL
),
s3 AS (
  SELECT lv.key_level, lv.k1, lv.k2, min(lv.ts) AS t3
  FROM lv JOIN s2 USING (key_level, k1, k2)
  WHERE lv.behavior = 'buy' AND lv.ts >= s2.t2 GROUP BY ALL
),
levels AS (SELECT * FROM (VALUES ('user'), ('user_category'), ('user_item')) l(key_level)),
n AS (
  SELECT key_level,
         (SELECT count(*) FROM s1 WHERE s1.key_level = l.key_level) AS n1,
         (SELECT count(*) FROM s2 WHERE s2.key_level = l.key_level) AS n2,
         (SELECT count(*) FROM s3 WHERE s3.key_level = l.key_level) AS n3
  FROM levels l
)
SELECT key_level, 1 AS step, 'pv' AS step_name, n1::BIGINT AS n, NULL::DOUBLE AS rate_from_previous, (n1 / NULLIF(n1, 0))::DOUBLE AS rate_from_first FROM n
UNION ALL SELECT key_level, 2, 'fav_cart', n2::BIGINT, (n2 / NULLIF(n1, 0))::DOUBLE, (n2 / NULLIF(n1, 0))::DOUBLE FROM n
UNION ALL SELECT key_level, 3, 'buy', n3::BIGINT, (n3 / NULLIF(n2, 0))::DOUBLE, (n3 / NULLIF(n1, 0))::DOUBLE FROM n
