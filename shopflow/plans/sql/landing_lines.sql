-- Latest landing per batch, and its lines classified as blank, header or data.
m AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY landed_at DESC, landing_id DESC) AS rn,
         count(*) OVER (PARTITION BY batch_id) AS n_landings
  FROM batch_manifest
),
chosen AS (SELECT batch_id, landing_id AS chosen_landing_id, n_landings, declared_lines FROM m WHERE rn = 1),
bodies AS (
  SELECT landing_id, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS body
  FROM behavior_lines
),
kinds AS (
  SELECT *, CASE WHEN regexp_full_match(body, '\s*') THEN 'blank'
                 WHEN lower(trim(split_part(body, ',', 1))) = 'user_id' THEN 'header'
                 ELSE 'data' END AS kind
  FROM bodies
)
