SELECT category_id,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS n_pv, count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS n_fav,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS n_cart, count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS n_buy,
       count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS n_buyers,
       (count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') / count(DISTINCT user_id))::DOUBLE AS conversion_rate
FROM clean GROUP BY category_id
