, hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24))
SELECT h.hour, count(DISTINCT c.user_id)::BIGINT AS active_users,
       count(DISTINCT c.user_id) FILTER (WHERE c.behavior = 'buy')::BIGINT AS buyers,
       count(c.user_id) FILTER (WHERE c.behavior = 'buy')::BIGINT AS n_purchases,
       (count(DISTINCT c.user_id) FILTER (WHERE c.behavior = 'buy') / NULLIF(count(DISTINCT c.user_id), 0))::DOUBLE AS conversion_rate
FROM hours h LEFT JOIN cal c ON c.hour = h.hour GROUP BY h.hour
