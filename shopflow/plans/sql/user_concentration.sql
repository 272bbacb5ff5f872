, per_user AS (SELECT user_id, count(*) AS n, count(*) FILTER (WHERE behavior = 'buy') AS nb FROM clean GROUP BY user_id),
ranked AS (SELECT *, (SELECT count(*) FROM per_user q WHERE q.n > p.n) AS n_more FROM per_user p),
tot AS (SELECT count(*) AS u, sum(n) AS e, sum(nb) AS b FROM per_user),
pcts AS (SELECT * FROM (VALUES (15), (40)) x(top_pct))
SELECT top_pct::INTEGER AS top_pct, (SELECT u FROM tot)::BIGINT AS n_users,
       count(r.user_id)::BIGINT AS n_top_users,
       (count(r.user_id) / (SELECT u FROM tot))::DOUBLE AS user_share,
       (coalesce(sum(r.n), 0) / (SELECT e FROM tot))::DOUBLE AS event_share,
       (coalesce(sum(r.nb), 0) / NULLIF((SELECT b FROM tot), 0))::DOUBLE AS purchase_share
FROM pcts LEFT JOIN ranked r ON r.n_more * 100 < pcts.top_pct * (SELECT u FROM tot)
GROUP BY top_pct
