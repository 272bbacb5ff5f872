-- Data lines of the latest landings split into five typed fields with a parse_error.
fields AS (
  SELECT k.landing_id, c.batch_id, k.line_no, len(string_split(k.body, ',')) AS n_fields,
         list_transform(string_split(k.body, ','), lambda f: trim(f, ' ')) AS p
  FROM kinds k JOIN chosen c ON c.chosen_landing_id = k.landing_id
  WHERE k.kind = 'data'
),
unq AS (
  SELECT landing_id, batch_id, line_no, n_fields,
         list_transform(p, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                     THEN substring(f, 2, length(f) - 2) ELSE f END) AS q
  FROM fields
),
vals AS (
  SELECT landing_id, batch_id, line_no, n_fields,
         list_transform(q, lambda f: CASE WHEN f IN ('', '\N', 'NULL') THEN NULL ELSE f END) AS v
  FROM unq
),
typed AS (
  SELECT *, v[1] AS s1, v[2] AS s2, v[3] AS s3, v[4] AS s4, v[5] AS s5,
         CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS i1,
         CASE WHEN regexp_full_match(v[2], '-?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS i2,
         CASE WHEN regexp_full_match(v[3], '-?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS i3,
         CASE WHEN regexp_full_match(v[5], '-?[0-9]+') THEN TRY_CAST(v[5] AS BIGINT) END AS i5
  FROM vals
),
flagged AS (
  SELECT *, (n_fields <> 5 OR (s1 IS NOT NULL AND i1 IS NULL) OR (s2 IS NOT NULL AND i2 IS NULL)
             OR (s3 IS NOT NULL AND i3 IS NULL) OR (s5 IS NOT NULL AND i5 IS NULL)) AS malformed
  FROM typed
),
parsed AS (
  SELECT landing_id, batch_id, line_no,
         CASE WHEN NOT malformed THEN i1 END AS user_id,
         CASE WHEN NOT malformed THEN i2 END AS item_id,
         CASE WHEN NOT malformed THEN i3 END AS category_id,
         CASE WHEN NOT malformed THEN s4 END AS behavior,
         CASE WHEN NOT malformed AND i5 >= 0 AND i5 < 253402300800 THEN i5 END AS epoch,
         CASE WHEN NOT malformed AND i5 >= 0 AND i5 < 253402300800 THEN make_timestamp((i5 + 28800) * 1000000) END AS ts,
         CASE WHEN malformed THEN 'malformed' WHEN i5 < 0 OR i5 >= 253402300800 THEN 'bad_time' END AS parse_error
  FROM flagged
)
