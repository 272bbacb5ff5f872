, per_key AS (
  SELECT category_id, user_id, item_id, min(ts) FILTER (WHERE behavior = 'cart') AS first_cart,
         max(ts) FILTER (WHERE behavior = 'buy') AS last_buy
  FROM clean GROUP BY category_id, user_id, item_id
)
SELECT category_id, count(*)::BIGINT AS n_source,
       count(*) FILTER (WHERE last_buy >= first_cart)::BIGINT AS n_converted,
       (count(*) - count(*) FILTER (WHERE last_buy >= first_cart))::BIGINT AS n_abandoned,
       (count(*) FILTER (WHERE last_buy >= first_cart) / count(*))::DOUBLE AS rate
FROM per_key WHERE first_cart IS NOT NULL GROUP BY category_id
