, firsts AS (SELECT user_id, min(event_date) AS first_date FROM cal GROUP BY user_id)
SELECT event_date, count(*)::BIGINT AS n_events, count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv')::BIGINT AS uv,
       (count(*) FILTER (WHERE behavior = 'pv') / NULLIF(count(DISTINCT user_id) FILTER (WHERE behavior = 'pv'), 0))::DOUBLE AS pv_per_uv,
       count(DISTINCT user_id)::BIGINT AS dau,
       (SELECT count(*) FROM firsts f WHERE f.first_date = c.event_date)::BIGINT AS new_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS buyers,
       count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS n_purchases,
       (count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') / count(DISTINCT user_id))::DOUBLE AS conversion_rate,
       CAST(coalesce(sum(coalesce(amount, 0)) FILTER (WHERE behavior = 'buy'), 0) AS DECIMAL(28, 2)) AS revenue
FROM cal c GROUP BY event_date
