SELECT event_date, category_id, behavior, grouping_id(event_date, category_id, behavior)::INTEGER AS grouping_id,
       count(*)::BIGINT AS n_events, count(DISTINCT user_id)::BIGINT AS n_users
FROM cal GROUP BY CUBE (event_date, category_id, behavior)
