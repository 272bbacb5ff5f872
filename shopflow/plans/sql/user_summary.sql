SELECT user_id, count(*)::BIGINT AS n_events,
       count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS n_pv,
       count(*) FILTER (WHERE behavior = 'fav')::BIGINT AS n_fav,
       count(*) FILTER (WHERE behavior = 'cart')::BIGINT AS n_cart,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS n_buy,
       count(DISTINCT event_date)::BIGINT AS active_days, min(ts) AS first_ts, max(ts) AS last_ts
FROM cal GROUP BY user_id
