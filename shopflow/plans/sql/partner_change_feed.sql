, hourly AS (
  SELECT * FROM (
    SELECT *, make_timestamp((epoch_us(sent_at) // 3600000000 + 1) * 3600000000 + 28800000000) AS run_at,
           row_number() OVER (PARTITION BY event_id, epoch_us(sent_at) // 3600000000
                              ORDER BY sent_at DESC, action DESC, attrs DESC NULLS LAST) AS rn
    FROM partner_events WHERE sent_at IS NOT NULL
  ) WHERE rn = 1
), versions AS (
  SELECT h.event_id, h.run_at,
         CASE WHEN c.behavior IS NOT NULL AND h.member_id >= 0 AND h.sku_id >= 0 AND h.category_id >= 0
                   AND epoch_us(h.occurred_at) >= 1740931200000000 AND epoch_us(h.occurred_at) < 1744560000000000
              THEN struct_pack(
                user_id := h.member_id, item_id := h.sku_id, category_id := h.category_id, behavior := c.behavior,
                ts := make_timestamp(epoch_us(h.occurred_at) + 28800000000),
                amount := CASE WHEN c.behavior = 'buy' AND json_valid(h.attrs)
                          THEN CAST(TRY_CAST(json_extract_string(h.attrs, '$.price') AS DECIMAL(30, 10))
                                    * coalesce(TRY_CAST(json_extract_string(h.attrs, '$.qty') AS BIGINT), 1) AS DECIMAL(18, 2)) END,
                channel := CASE WHEN json_valid(h.attrs) THEN json_extract_string(h.attrs, '$.channel') END) END AS bound_row
  FROM hourly h LEFT JOIN behavior_codes c ON c.code = lower(trim(h.action, ' ' || chr(9) || chr(13) || chr(10)))
), steps AS (
  SELECT *, lag(bound_row) OVER (PARTITION BY event_id ORDER BY run_at) AS earlier FROM versions
)
SELECT run_at, event_id,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN bound_row IS NULL THEN 'delete' ELSE 'update' END AS change,
       bound_row.user_id AS user_id, bound_row.item_id AS item_id, bound_row.category_id AS category_id, bound_row.behavior AS behavior,
       bound_row.ts AS ts, bound_row.amount AS amount, bound_row.channel AS channel
FROM steps WHERE earlier IS DISTINCT FROM bound_row
