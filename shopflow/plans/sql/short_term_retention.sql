, ud AS (SELECT DISTINCT user_id, event_date FROM cal),
last AS (SELECT max(event_date) AS d FROM ud),
offs AS (SELECT * FROM (VALUES (1), (3)) o(offset_days))
SELECT a.event_date, o.offset_days::INTEGER AS offset_days, count(DISTINCT a.user_id)::BIGINT AS n_users,
       CASE WHEN a.event_date + o.offset_days <= (SELECT d FROM last)
            THEN count(DISTINCT b.user_id) END::BIGINT AS n_retained,
       CASE WHEN a.event_date + o.offset_days <= (SELECT d FROM last)
            THEN count(DISTINCT b.user_id) / count(DISTINCT a.user_id) END::DOUBLE AS rate
FROM ud a CROSS JOIN offs o
LEFT JOIN ud b ON b.user_id = a.user_id AND b.event_date = a.event_date + o.offset_days
GROUP BY a.event_date, o.offset_days
