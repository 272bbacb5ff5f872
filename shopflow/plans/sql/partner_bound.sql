-- Partner feed on the canonical schema: latest delivery per event, mapped through behavior_codes.
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY sent_at DESC, action DESC, attrs DESC NULLS LAST) AS rn
    FROM partner_events
  ) WHERE rn = 1
),
bound AS (
  SELECT l.event_id, l.member_id AS user_id, l.sku_id AS item_id, l.category_id, c.behavior,
         make_timestamp(epoch_us(l.occurred_at) + 28800000000) AS ts,
         CASE WHEN c.behavior = 'buy' AND json_valid(l.attrs)
              THEN CAST(TRY_CAST(json_extract_string(l.attrs, '$.price') AS DECIMAL(30, 10))
                        * coalesce(TRY_CAST(json_extract_string(l.attrs, '$.qty') AS BIGINT), 1) AS DECIMAL(18, 2)) END AS amount,
         CASE WHEN json_valid(l.attrs) THEN json_extract_string(l.attrs, '$.channel') END AS channel
  FROM latest l
  JOIN behavior_codes c ON c.code = lower(trim(l.action, ' ' || chr(9) || chr(13) || chr(10))) AND c.behavior IS NOT NULL
  WHERE l.member_id IS NOT NULL AND l.sku_id IS NOT NULL AND l.category_id IS NOT NULL AND l.occurred_at IS NOT NULL
    AND l.member_id >= 0 AND l.sku_id >= 0 AND l.category_id >= 0
    AND epoch_us(l.occurred_at) >= 1740931200000000 AND epoch_us(l.occurred_at) < 1744560000000000
)
