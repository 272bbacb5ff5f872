-- Daily partner order revenue, gross and net of orders whose latest delivery is a refund.
, deliveries AS (
  SELECT p.*, lower(trim(p.action, ' ' || chr(9) || chr(13) || chr(10))) AS code,
         coalesce(c.behavior = 'buy', false) AS is_order
  FROM partner_events p
  LEFT JOIN behavior_codes c ON c.code = lower(trim(p.action, ' ' || chr(9) || chr(13) || chr(10)))
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY event_id ORDER BY sent_at DESC, action DESC, attrs DESC NULLS LAST) AS rn,
         row_number() OVER (PARTITION BY event_id, is_order ORDER BY sent_at DESC, action DESC, attrs DESC NULLS LAST) AS kind_rn
  FROM deliveries
),
last_delivery AS (
  SELECT event_id, code AS last_code, is_order AS last_is_order FROM ranked WHERE rn = 1
),
orders AS (
  SELECT CAST(make_timestamp(epoch_us(o.occurred_at) + 28800000000) AS DATE) AS event_date,
         CASE WHEN json_valid(o.attrs)
              THEN CAST(TRY_CAST(json_extract_string(o.attrs, '$.price') AS DECIMAL(30, 10))
                        * coalesce(TRY_CAST(json_extract_string(o.attrs, '$.qty') AS BIGINT), 1) AS DECIMAL(18, 2)) END AS amount,
         l.last_code = 'refund' AS refunded
  FROM ranked o JOIN last_delivery l USING (event_id)
  WHERE o.is_order AND o.kind_rn = 1 AND (l.last_is_order OR l.last_code = 'refund')
    AND o.member_id IS NOT NULL AND o.sku_id IS NOT NULL AND o.category_id IS NOT NULL AND o.occurred_at IS NOT NULL
    AND o.member_id >= 0 AND o.sku_id >= 0 AND o.category_id >= 0
    AND epoch_us(o.occurred_at) >= 1740931200000000 AND epoch_us(o.occurred_at) < 1744560000000000
)
SELECT event_date,
       CAST(count(*) AS BIGINT) AS n_orders,
       coalesce(sum(amount), 0) AS gross_revenue,
       CAST(count(*) FILTER (WHERE refunded) AS BIGINT) AS n_refunded,
       coalesce(sum(amount) FILTER (WHERE refunded), 0) AS refunded_revenue,
       coalesce(sum(amount) FILTER (WHERE NOT refunded), 0) AS net_revenue,
       count(*) FILTER (WHERE refunded) / count(*) AS refund_rate
FROM orders
GROUP BY 1
