, per AS (SELECT week_start, category_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users FROM cal WHERE behavior = 'buy' GROUP BY ALL)
SELECT * FROM (
  SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_events DESC, category_id)::INTEGER AS rank,
         category_id, n_events::BIGINT AS n_events, n_users::BIGINT AS n_users FROM per
) WHERE rank <= 10
