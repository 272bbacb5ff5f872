, @landing_lines, @parsed_lines,
ok AS (
  SELECT user_id, item_id, category_id, lower(trim(behavior, ' ' || chr(9) || chr(13) || chr(10))) AS behavior, epoch
  FROM parsed WHERE parse_error IS NULL
)
SELECT DISTINCT user_id, item_id, category_id, behavior, make_timestamp((epoch + 28800) * 1000000) AS ts,
       CAST(NULL AS DECIMAL(18, 2)) AS amount, CAST(make_timestamp((epoch + 28800) * 1000000) AS DATE) AS event_date
FROM ok
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND behavior IS NOT NULL AND epoch IS NOT NULL
  AND user_id >= 0 AND item_id >= 0 AND category_id >= 0 AND behavior IN ('pv', 'fav', 'cart', 'buy')
  AND epoch >= 1740931200 AND epoch < 1744560000
