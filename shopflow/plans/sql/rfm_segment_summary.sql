, rfm AS (
  SELECT user_id, ((SELECT max(event_date) FROM cal) + 1 - max(event_date))::INTEGER AS recency_days,
         count(*)::BIGINT AS frequency, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS monetary
  FROM cal WHERE behavior = 'buy' GROUP BY user_id
),
t AS (SELECT count(*) AS n, sum(recency_days) AS sr, sum(frequency) AS sf, sum(monetary) AS sm FROM rfm),
seg AS (
  SELECT r.*,
         CASE WHEN r.recency_days * t.n <= t.sr AND r.frequency * t.n >= t.sf THEN 'champion'
              WHEN r.recency_days * t.n <= t.sr THEN 'developing'
              WHEN r.frequency * t.n >= t.sf THEN 'at_risk'
              ELSE 'lapsed' END AS segment,
         r.monetary * t.n >= t.sm AS high_value
  FROM rfm r, t
)
SELECT segment, high_value, count(*)::BIGINT AS n_users, (count(*) / (SELECT n FROM t))::DOUBLE AS user_share,
       sum(frequency)::BIGINT AS n_purchases, (sum(frequency) / (SELECT sf FROM t))::DOUBLE AS purchase_share,
       CAST(sum(monetary) AS DECIMAL(38, 2)) AS monetary
FROM seg GROUP BY segment, high_value
