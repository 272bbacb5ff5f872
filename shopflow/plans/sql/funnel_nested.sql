, lv AS (
  SELECT 'user' AS key_level, user_id AS k1, 0 AS k2, behavior FROM clean
  UNION ALL SELECT 'user_category', user_id, category_id, behavior FROM clean
  UNION ALL SELECT 'user_item', user_id, item_id, behavior FROM clean
),
per_key AS (
  SELECT key_level, k1, k2,
         bool_or(behavior = 'pv') AS f1, bool_or(behavior IN ('fav', 'cart')) AS f2, bool_or(behavior = 'buy') AS f3
  FROM lv GROUP BY key_level, k1, k2
),
levels AS (SELECT * FROM (VALUES ('user'), ('user_category'), ('user_item')) l(key_level)),
n AS (
  SELECT l.key_level,
         count(p.k1) FILTER (WHERE f1) AS n1,
         count(p.k1) FILTER (WHERE f1 AND f2) AS n2,
         count(p.k1) FILTER (WHERE f1 AND f2 AND f3) AS n3
  FROM levels l LEFT JOIN per_key p USING (key_level) GROUP BY l.key_level
)
SELECT key_level, 1 AS step, 'pv' AS step_name, n1::BIGINT AS n, NULL::DOUBLE AS rate_from_previous, (n1 / NULLIF(n1, 0))::DOUBLE AS rate_from_first FROM n
UNION ALL SELECT key_level, 2, 'fav_cart', n2::BIGINT, (n2 / NULLIF(n1, 0))::DOUBLE, (n2 / NULLIF(n1, 0))::DOUBLE FROM n
UNION ALL SELECT key_level, 3, 'buy', n3::BIGINT, (n3 / NULLIF(n2, 0))::DOUBLE, (n3 / NULLIF(n1, 0))::DOUBLE FROM n
