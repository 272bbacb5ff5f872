, per AS (SELECT category_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM clean WHERE behavior = 'buy' GROUP BY category_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_events DESC, category_id)::INTEGER AS rank, category_id, n_events::BIGINT AS n_events, n_users::BIGINT AS n_users FROM per
) WHERE rank <= 10
