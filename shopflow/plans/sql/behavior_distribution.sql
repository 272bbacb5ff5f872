SELECT behavior, count(*)::BIGINT AS n_events, count(DISTINCT user_id)::BIGINT AS n_users,
       (count(*) / (SELECT count(*) FROM clean))::DOUBLE AS share
FROM clean GROUP BY behavior
