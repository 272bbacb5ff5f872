, grid AS (SELECT CAST(d.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour
           FROM range(1, 8) d, range(24) h)
SELECT g.weekday, g.hour, count(c.user_id)::BIGINT AS n_events,
       count(c.user_id) FILTER (WHERE c.behavior = 'buy')::BIGINT AS n_buy
FROM grid g LEFT JOIN cal c ON c.weekday = g.weekday AND c.hour = g.hour
GROUP BY g.weekday, g.hour
