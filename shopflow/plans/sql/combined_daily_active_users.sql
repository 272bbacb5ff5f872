, @partner_bound,
tagged AS (
  SELECT DISTINCT event_date, user_id, 1 AS l, 0 AS p FROM cal
  UNION ALL SELECT DISTINCT CAST(ts AS DATE), user_id, 0, 1 FROM bound
),
per AS (SELECT event_date, user_id, max(l) AS l, max(p) AS p FROM tagged GROUP BY ALL)
SELECT event_date, sum(l)::BIGINT AS log_dau, sum(p)::BIGINT AS partner_dau,
       count(*) FILTER (WHERE l = 1 AND p = 1)::BIGINT AS both, count(*)::BIGINT AS dau
FROM per GROUP BY event_date
