-- Users by active days and by their number of rows of each behaviour.
, per_user AS (
  SELECT user_id, count(DISTINCT event_date) AS active_days, count(*) FILTER (WHERE behavior = 'pv') AS n_pv, count(*) FILTER (WHERE behavior = 'fav') AS n_fav,
         count(*) FILTER (WHERE behavior = 'cart') AS n_cart, count(*) FILTER (WHERE behavior = 'buy') AS n_buy
  FROM cal GROUP BY user_id
),
long AS (UNPIVOT per_user ON active_days, n_pv, n_fav, n_cart, n_buy INTO NAME measure VALUE v),
binned AS (SELECT measure, CASE WHEN measure = 'n_pv' THEN 10 ELSE 1 END AS width, v // CASE WHEN measure = 'n_pv' THEN 10 ELSE 1 END AS b FROM long)
SELECT measure, (b * width)::BIGINT AS bin_start, ((b + 1) * width)::BIGINT AS bin_end, count(*)::BIGINT AS n_users FROM binned GROUP BY ALL
