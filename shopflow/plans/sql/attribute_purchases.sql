-- Every purchase beside the best of all clicks of its user and item in the seven days before it.
, @partner_bound,
purchases AS (
  SELECT user_id, item_id, category_id, ts, max(amount) AS amount FROM (
    SELECT user_id, item_id, category_id, behavior, ts, amount FROM clean UNION ALL SELECT user_id, item_id, category_id, behavior, ts, amount FROM bound
  ) WHERE behavior = 'buy' GROUP BY ALL
),
touches AS (
  SELECT user_id, item_id, ts, 'log' AS touch_source, NULL AS channel FROM clean WHERE behavior = 'pv'
  UNION ALL SELECT user_id, item_id, ts, 'partner', channel FROM bound WHERE behavior = 'pv'
),
credited AS (
  SELECT p.amount, coalesce(t.touch_source, 'none') AS touch_source, t.channel,
         row_number() OVER (PARTITION BY p.user_id, p.item_id, p.category_id, p.ts ORDER BY t.ts DESC, t.touch_source DESC, t.channel NULLS LAST) AS r
  FROM purchases p LEFT JOIN touches t ON t.user_id = p.user_id AND t.item_id = p.item_id AND t.ts <= p.ts AND t.ts >= p.ts - INTERVAL 7 DAY
)
SELECT touch_source, channel, count(*)::BIGINT AS n_purchases, count(*) / (SELECT count(*) FROM purchases)::DOUBLE AS purchase_share,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM credited WHERE r = 1 GROUP BY touch_source, channel
