, per_user AS (SELECT week_start, user_id, count(*) FILTER (WHERE behavior = 'buy') AS nb FROM cal GROUP BY ALL)
SELECT week_start, count(*) FILTER (WHERE nb >= 1)::BIGINT AS n_base,
       count(*) FILTER (WHERE nb >= 2)::BIGINT AS n_repeat,
       (count(*) FILTER (WHERE nb >= 2) / NULLIF(count(*) FILTER (WHERE nb >= 1), 0))::DOUBLE AS rate
FROM per_user GROUP BY week_start
