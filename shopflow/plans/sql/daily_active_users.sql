SELECT event_date, count(DISTINCT user_id)::BIGINT AS dau FROM cal GROUP BY event_date
