, per_user AS (SELECT user_id, count(*) AS n FROM clean GROUP BY user_id)
SELECT (floor(n / 10) * 10)::BIGINT AS bin_start, (floor(n / 10) * 10 + 10)::BIGINT AS bin_end,
       count(*)::BIGINT AS n_users
FROM per_user GROUP BY 1, 2
