, t AS (
  SELECT *, lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) AS nb,
         CASE
           WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR behavior IS NULL OR ts IS NULL
                OR trim(behavior, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'missing'
           WHEN user_id < 0 OR item_id < 0 OR category_id < 0 OR amount < 0
                OR lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('pv', 'fav', 'cart', 'buy') THEN 'bad_value'
           WHEN ts < 1740931200 OR ts >= 1744560000 THEN 'bad_time'
         END AS reason
  FROM behavior_log
),
ok AS (SELECT count(*) AS n, count(DISTINCT (user_id, item_id, category_id, nb, ts)) AS k FROM t WHERE reason IS NULL),
outcomes AS (
  SELECT reason AS outcome, count(*) AS n_rows FROM t WHERE reason IS NOT NULL GROUP BY reason
  UNION ALL SELECT 'kept', k FROM ok
  UNION ALL SELECT 'duplicate', n - k FROM ok
)
SELECT outcome, n_rows::BIGINT AS n_rows FROM outcomes WHERE n_rows > 0
