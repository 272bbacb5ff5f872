-- Visits of each user: a pause of more than 30 minutes starts a new one.
, marked AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh FROM clean WINDOW w AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS n_events,
       count(DISTINCT item_id)::BIGINT AS n_items, count(*) FILTER (WHERE behavior = 'buy')::BIGINT AS n_buy
FROM numbered GROUP BY user_id, visit
