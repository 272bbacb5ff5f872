-- Buyers and repeat buyers of every day, week and month, within it and up to its last date.
, starts AS (
  SELECT DISTINCT 'day' AS period, event_date AS period_start, event_date AS last_date FROM cal
  UNION SELECT DISTINCT 'week', week_start, week_start + 6 FROM cal
  UNION SELECT DISTINCT 'month', CAST(date_trunc('month', ts) AS DATE), last_day(ts) FROM cal
),
counted AS (
  SELECT period, period_start, cumulative, user_id, count(*) AS n
  FROM starts CROSS JOIN (VALUES (false), (true)) c(cumulative)
  JOIN cal ON behavior = 'buy' AND event_date <= last_date AND (cumulative OR event_date >= period_start) GROUP BY ALL
)
SELECT period, period_start, cumulative, count(n)::BIGINT AS n_base, count(n) FILTER (WHERE n > 1)::BIGINT AS n_repeat,
       count(n) FILTER (WHERE n > 1) / nullif(count(n), 0)::DOUBLE AS rate
FROM starts CROSS JOIN (VALUES (false), (true)) c(cumulative) LEFT JOIN counted USING (period, period_start, cumulative) GROUP BY ALL
