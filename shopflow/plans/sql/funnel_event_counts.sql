, n AS (
  SELECT count(*) FILTER (WHERE behavior = 'pv') AS n1,
         count(*) FILTER (WHERE behavior IN ('fav', 'cart')) AS n2,
         count(*) FILTER (WHERE behavior = 'buy') AS n3
  FROM clean
)
SELECT 1 AS step, 'pv' AS step_name, n1::BIGINT AS n, NULL::DOUBLE AS rate_from_previous, (n1 / NULLIF(n1, 0))::DOUBLE AS rate_from_first FROM n
UNION ALL SELECT 2, 'fav_cart', n2::BIGINT, (n2 / NULLIF(n1, 0))::DOUBLE, (n2 / NULLIF(n1, 0))::DOUBLE FROM n
UNION ALL SELECT 3, 'buy', n3::BIGINT, (n3 / NULLIF(n2, 0))::DOUBLE, (n3 / NULLIF(n1, 0))::DOUBLE FROM n
