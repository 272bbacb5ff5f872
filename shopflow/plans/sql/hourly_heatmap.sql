, grid AS (SELECT b.behavior, h.hour FROM (VALUES ('pv'), ('fav'), ('cart'), ('buy')) b(behavior),
           (SELECT CAST(range AS INTEGER) AS hour FROM range(24)) h)
SELECT g.behavior, g.hour, count(c.user_id)::BIGINT AS n_events
FROM grid g LEFT JOIN cal c ON c.behavior = g.behavior AND c.hour = g.hour
GROUP BY g.behavior, g.hour
