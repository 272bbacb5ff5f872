-- The daily figures as every nightly run would give them, each from all rows received before its midnight.
, valid AS (
  SELECT user_id, item_id, category_id, lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) AS behavior,
         make_timestamp((ts + 28800) * 1000000) AS ts, amount, CAST(make_timestamp(epoch_us(received_at) + 28800000000) AS DATE) + 1 AS seen_on
  FROM behavior_log
  WHERE user_id >= 0 AND item_id >= 0 AND category_id >= 0 AND (amount IS NULL OR amount >= 0) AND ts >= 1740931200 AND ts < 1744560000
    AND lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) IN ('pv', 'fav', 'cart', 'buy')
),
nights AS (SELECT DISTINCT seen_on AS run_on FROM valid UNION SELECT DISTINCT CAST(ts AS DATE) + 1 FROM valid),
seen AS (
  SELECT run_on, user_id, behavior, ts, max(amount) AS amount FROM nights JOIN valid ON seen_on <= run_on
  GROUP BY run_on, user_id, item_id, category_id, behavior, ts
),
figures AS (
  SELECT CAST(ts AS DATE) AS event_date, run_on, count(*) AS n_events, count(DISTINCT user_id) AS dau,
         coalesce(sum(amount) FILTER (WHERE behavior = 'buy'), 0) AS revenue
  FROM seen GROUP BY ALL
),
final AS (SELECT event_date, max(n_events) AS n_events, max(dau) AS dau, max(revenue) AS revenue FROM figures GROUP BY event_date)
SELECT f.event_date, coalesce(d.n_events, 0)::BIGINT AS first_n_events, coalesce(d.dau, 0)::BIGINT AS first_dau,
       coalesce(d.revenue, 0)::DECIMAL(28, 2) AS first_revenue,
       f.n_events::BIGINT AS final_n_events, f.dau::BIGINT AS final_dau, f.revenue::DECIMAL(28, 2) AS final_revenue,
       (SELECT min(s.run_on) FROM figures s WHERE s.event_date = f.event_date AND s.run_on > f.event_date
        AND s.n_events = f.n_events AND s.dau = f.dau AND s.revenue = f.revenue) AS settled_on
FROM final f LEFT JOIN figures d ON d.event_date = f.event_date AND d.run_on = f.event_date + 1
