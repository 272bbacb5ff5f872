, hourly AS (SELECT behavior, hour, count(*) AS n FROM cal GROUP BY behavior, hour),
starts AS (SELECT CAST(range AS INTEGER) AS start_hour FROM range(24)),
win AS (
  SELECT b.behavior, s.start_hour, coalesce(sum(h.n), 0) AS n_window
  FROM (SELECT DISTINCT behavior FROM hourly) b CROSS JOIN starts s
  LEFT JOIN hourly h ON h.behavior = b.behavior
       AND (h.hour = s.start_hour OR h.hour = (s.start_hour + 1) % 24)
  GROUP BY b.behavior, s.start_hour
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY behavior ORDER BY n_window DESC, start_hour) AS rn FROM win)
SELECT r.behavior, r.start_hour, r.n_window::BIGINT AS n_events,
       (r.n_window / (SELECT sum(n) FROM hourly h WHERE h.behavior = r.behavior))::DOUBLE AS share
FROM ranked r WHERE rn = 1
