, rfm AS (
  SELECT user_id, ((SELECT max(event_date) FROM cal) + 1 - max(event_date))::INTEGER AS recency_days,
         count(*)::BIGINT AS frequency, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS monetary
  FROM cal WHERE behavior = 'buy' GROUP BY user_id
)
SELECT * FROM rfm
