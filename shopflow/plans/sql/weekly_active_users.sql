SELECT week_start, count(DISTINCT user_id)::BIGINT AS wau, count(DISTINCT event_date)::BIGINT AS days_observed
FROM cal GROUP BY week_start
