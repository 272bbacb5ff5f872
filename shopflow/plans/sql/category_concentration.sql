, per AS (SELECT category_id, count(*) AS n_events FROM clean WHERE behavior IN ('fav', 'cart') GROUP BY category_id),
tot AS (SELECT sum(n_events) AS t FROM per),
ranked AS (SELECT row_number() OVER (ORDER BY n_events DESC, category_id) AS rank, category_id, n_events FROM per)
SELECT rank::INTEGER AS rank, category_id, n_events::BIGINT AS n_events, (n_events / (SELECT t FROM tot))::DOUBLE AS share,
       (sum(n_events) OVER (ORDER BY rank) / (SELECT t FROM tot))::DOUBLE AS cumulative_share
FROM ranked WHERE rank <= 3
