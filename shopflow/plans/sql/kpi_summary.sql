, per_user AS (SELECT user_id, count(*) FILTER (WHERE behavior = 'buy') AS nb FROM clean GROUP BY user_id)
SELECT count(*)::BIGINT AS n_events, count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT item_id)::BIGINT AS n_items,
       count(DISTINCT category_id)::BIGINT AS n_categories,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS n_pv, count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS n_fav,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS n_cart, count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS n_buy,
       (SELECT count(*) FROM per_user WHERE nb >= 1)::BIGINT AS n_buyers,
       ((SELECT count(*) FROM per_user WHERE nb >= 1) / NULLIF(count(DISTINCT user_id), 0))::DOUBLE AS conversion_rate,
       ((SELECT count(*) FROM per_user WHERE nb >= 2) / NULLIF((SELECT count(*) FROM per_user WHERE nb >= 1), 0))::DOUBLE AS repurchase_rate
FROM clean
