-- Events of every hour of every date with a row.
, hours AS (SELECT DISTINCT event_date, h::INTEGER AS hour FROM cal CROSS JOIN range(24) r(h))
SELECT event_date, hour, count(user_id)::BIGINT AS n_events FROM hours LEFT JOIN cal USING (event_date, hour) GROUP BY ALL
