SELECT event_date, count(*) FILTER (WHERE behavior = 'pv')::BIGINT AS pv,
       count(DISTINCT user_id) FILTER (WHERE behavior = 'pv')::BIGINT AS uv,
       (count(*) FILTER (WHERE behavior = 'pv') / NULLIF(count(DISTINCT user_id) FILTER (WHERE behavior = 'pv'), 0))::DOUBLE AS pv_per_uv
FROM cal GROUP BY event_date
