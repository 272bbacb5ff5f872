, weeks AS (SELECT DISTINCT week_start FROM cal),
buys AS (SELECT user_id, event_date FROM cal WHERE behavior = 'buy'),
per AS (
  SELECT w.week_start, b.user_id, count(*) AS nb
  FROM weeks w JOIN buys b ON b.event_date <= w.week_start + 6 GROUP BY ALL
)
SELECT w.week_start, count(p.user_id) FILTER (WHERE p.nb >= 1)::BIGINT AS n_base,
       count(p.user_id) FILTER (WHERE p.nb >= 2)::BIGINT AS n_repeat,
       (count(p.user_id) FILTER (WHERE p.nb >= 2) / NULLIF(count(p.user_id) FILTER (WHERE p.nb >= 1), 0))::DOUBLE AS rate
FROM weeks w LEFT JOIN per p USING (week_start) GROUP BY w.week_start
