, per_user AS (
  SELECT user_id, min(event_date) AS first_date, min(event_date) FILTER (WHERE behavior = 'buy') AS first_buy
  FROM cal GROUP BY user_id
)
SELECT (first_buy - first_date)::INTEGER AS days, count(*)::BIGINT AS n_users
FROM per_user WHERE first_buy IS NOT NULL GROUP BY 1
