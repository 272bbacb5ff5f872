, ud AS (SELECT DISTINCT user_id, event_date FROM cal),
firsts AS (SELECT user_id, min(event_date) AS cohort_date FROM ud GROUP BY user_id),
last AS (SELECT max(event_date) AS d FROM ud),
offs AS (SELECT * FROM (VALUES (1), (7), (30)) o(offset_days))
SELECT f.cohort_date, o.offset_days::INTEGER AS offset_days, count(DISTINCT f.user_id)::BIGINT AS cohort_size,
       CASE WHEN f.cohort_date + o.offset_days <= (SELECT d FROM last)
            THEN count(DISTINCT b.user_id) END::BIGINT AS n_retained,
       CASE WHEN f.cohort_date + o.offset_days <= (SELECT d FROM last)
            THEN count(DISTINCT b.user_id) / count(DISTINCT f.user_id) END::DOUBLE AS rate
FROM firsts f CROSS JOIN offs o
LEFT JOIN ud b ON b.user_id = f.user_id AND b.event_date = f.cohort_date + o.offset_days
GROUP BY f.cohort_date, o.offset_days
