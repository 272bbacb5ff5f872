, carted AS (
  SELECT user_id, item_id, min(ts) AS carted FROM clean WHERE behavior = 'cart' GROUP BY user_id, item_id
), abandoned AS (
  SELECT * FROM carted c WHERE NOT EXISTS (
    SELECT 1 FROM clean b WHERE b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.carted)
), pairs AS (
  SELECT DISTINCT a.user_id, a.item_id, b.item_id AS substitute_id
  FROM abandoned a
  JOIN clean c ON c.behavior = 'cart' AND c.user_id = a.user_id AND c.item_id = a.item_id
  JOIN clean b ON b.behavior = 'buy' AND b.user_id = a.user_id AND b.category_id = c.category_id AND b.item_id <> a.item_id
              AND b.ts >= c.ts AND b.ts <= c.ts + INTERVAL 168 HOUR
)
SELECT item_id, substitute_id, count(*)::BIGINT AS n_users, any_value(n)::BIGINT AS n_abandoned, count(*) / any_value(n) AS share
FROM pairs JOIN (SELECT item_id, count(*) AS n FROM abandoned GROUP BY item_id) USING (item_id)
GROUP BY item_id, substitute_id
