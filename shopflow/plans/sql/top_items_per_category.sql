, per AS (SELECT category_id, item_id, count(*) AS n_events FROM clean WHERE behavior = 'pv' GROUP BY ALL)
SELECT * FROM (
  SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY n_events DESC, item_id)::INTEGER AS rank,
         item_id, n_events::BIGINT AS n_events FROM per
) WHERE rank <= 3
