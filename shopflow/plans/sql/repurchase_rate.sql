, lv AS (
  SELECT 'user' AS key_level, user_id AS k1, 0 AS k2, behavior FROM clean
  UNION ALL SELECT 'user_category', user_id, category_id, behavior FROM clean
  UNION ALL SELECT 'user_item', user_id, item_id, behavior FROM clean
),
per_key AS (SELECT key_level, k1, k2, count(*) FILTER (WHERE behavior = 'buy') AS nb FROM lv GROUP BY ALL)
SELECT key_level, count(*)::BIGINT AS n_active,
       count(*) FILTER (WHERE nb >= 1)::BIGINT AS n_base,
       count(*) FILTER (WHERE nb >= 2)::BIGINT AS n_repeat,
       (count(*) FILTER (WHERE nb >= 2) / NULLIF(count(*) FILTER (WHERE nb >= 1), 0))::DOUBLE AS repurchase_rate,
       (count(*) FILTER (WHERE nb >= 2) / NULLIF(count(*), 0))::DOUBLE AS repurchase_rate_active
FROM per_key GROUP BY key_level
