-- The clean log: valid rows with copies collapsed, ts as shop-local (UTC+8) wall clock.
clean AS (
  SELECT user_id, item_id, category_id, behavior,
         make_timestamp((ts + 28800) * 1000000) AS ts,
         max(amount) AS amount
  FROM (
    SELECT user_id, item_id, category_id,
           lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) AS behavior, ts, amount
    FROM behavior_log
  ) r
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND ts IS NOT NULL
    AND user_id >= 0 AND item_id >= 0 AND category_id >= 0
    AND (amount IS NULL OR amount >= 0)
    AND behavior IN ('pv', 'fav', 'cart', 'buy')
    AND ts >= 1740931200 AND ts < 1744560000
  GROUP BY user_id, item_id, category_id, behavior, ts
),
cal AS (
  SELECT *, CAST(ts AS DATE) AS event_date,
         CAST(date_trunc('week', ts) AS DATE) AS week_start,
         CAST(isodow(ts) AS INTEGER) AS weekday,
         CAST(hour(ts) AS INTEGER) AS hour
  FROM clean
)
