, per AS (SELECT item_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM clean WHERE behavior = 'buy' GROUP BY item_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY n_events DESC, item_id)::INTEGER AS rank, item_id, n_events::BIGINT AS n_events, n_users::BIGINT AS n_users FROM per
) WHERE rank <= 10
