, per_user AS (SELECT category_id, user_id, count(*) AS nb FROM clean WHERE behavior = 'buy' GROUP BY ALL)
SELECT category_id, count(*)::BIGINT AS n_base, count(*) FILTER (WHERE nb >= 2)::BIGINT AS n_repeat,
       (count(*) FILTER (WHERE nb >= 2) / count(*))::DOUBLE AS rate
FROM per_user GROUP BY category_id
