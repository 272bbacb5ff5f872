-- Per batch: data lines of the latest landing by outcome, distinct valid events and those shared with other batches.
, @landing_lines, @parsed_lines,
checked AS (
  SELECT batch_id, parse_error, user_id, item_id, category_id, epoch,
         lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) AS nb,
         CASE
           WHEN parse_error IS NOT NULL THEN 'parse'
           WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior IS NULL OR epoch IS NULL
                OR trim(behavior, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'rejected'
           WHEN user_id < 0 OR item_id < 0 OR category_id < 0
                OR lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('pv', 'fav', 'cart', 'buy') THEN 'rejected'
           WHEN epoch < 1740931200 OR epoch >= 1744560000 THEN 'rejected'
           ELSE 'valid'
         END AS outcome
  FROM parsed
),
lines_per_batch AS (
  SELECT batch_id, count(*) AS n_data_lines,
         count(*) FILTER (WHERE outcome = 'parse') AS n_parse_errors,
         count(*) FILTER (WHERE outcome = 'rejected') AS n_rejected,
         count(*) FILTER (WHERE outcome = 'valid') AS n_valid
  FROM checked GROUP BY batch_id
),
events AS (
  SELECT DISTINCT batch_id, user_id, item_id, category_id, nb, epoch FROM checked WHERE outcome = 'valid'
),
shared AS (
  SELECT batch_id, count(*) AS n_events,
         count(*) FILTER (WHERE (SELECT count(*) FROM events o
                                 WHERE o.user_id = e.user_id AND o.item_id = e.item_id AND o.category_id = e.category_id
                                   AND o.nb = e.nb AND o.epoch = e.epoch) > 1) AS n_shared_events
  FROM events e GROUP BY batch_id
),
per_landing AS (SELECT landing_id, count(*) AS n_lines, count(*) FILTER (WHERE kind = 'data') AS n_data FROM kinds GROUP BY landing_id)
SELECT c.batch_id, c.chosen_landing_id AS landing_id, c.declared_lines,
       coalesce(l.n_data_lines, 0)::BIGINT AS n_data_lines, coalesce(l.n_parse_errors, 0)::BIGINT AS n_parse_errors,
       coalesce(l.n_rejected, 0)::BIGINT AS n_rejected, coalesce(l.n_valid, 0)::BIGINT AS n_valid,
       coalesce(s.n_events, 0)::BIGINT AS n_events, coalesce(s.n_shared_events, 0)::BIGINT AS n_shared_events,
       CASE WHEN coalesce(p.n_lines, 0) = 0 THEN 'missing'
            WHEN c.declared_lines IS NULL THEN 'unknown'
            WHEN coalesce(p.n_data, 0) < c.declared_lines THEN 'short'
            ELSE 'ok' END AS status
FROM chosen c
LEFT JOIN per_landing p ON p.landing_id = c.chosen_landing_id
LEFT JOIN lines_per_batch l ON l.batch_id = c.batch_id
LEFT JOIN shared s ON s.batch_id = c.batch_id
