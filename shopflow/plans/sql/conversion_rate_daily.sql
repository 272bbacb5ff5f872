SELECT event_date, count(DISTINCT user_id)::BIGINT AS active_users,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'buy')::BIGINT AS buyers,
       (count(DISTINCT user_id) FILTER (WHERE behavior = 'buy') / count(DISTINCT user_id))::DOUBLE AS conversion_rate
FROM cal GROUP BY event_date
