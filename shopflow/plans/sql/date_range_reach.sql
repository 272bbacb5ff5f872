, days AS (SELECT CAST(unnest(generate_series(DATE '2025-03-03', DATE '2025-04-13', INTERVAL 1 DAY)) AS DATE) AS day),
daily AS (SELECT DISTINCT user_id, category_id, behavior, event_date FROM cal)
SELECT s.day AS start_date, e.day AS end_date, category_id,
       count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv')::BIGINT AS n_pv_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'fav')::BIGINT AS n_fav_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'cart')::BIGINT AS n_cart_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS n_buy_users
FROM days s JOIN days e ON s.day <= e.day JOIN daily ON event_date BETWEEN s.day AND e.day
GROUP BY GROUPING SETS ((s.day, e.day, category_id), (s.day, e.day))
