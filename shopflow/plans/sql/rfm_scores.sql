, rfm AS (
  SELECT user_id, ((SELECT max(event_date) FROM cal) + 1 - max(event_date))::INTEGER AS recency_days,
         count(*)::BIGINT AS frequency, CAST(sum(coalesce(amount, 0)) AS DECIMAL(28, 2)) AS monetary
  FROM cal WHERE behavior = 'buy' GROUP BY user_id
),
b AS (SELECT count(*) AS n FROM rfm)
SELECT r.user_id, r.recency_days, r.frequency, r.monetary,
       (1 + floor(5 * (SELECT count(*) FROM rfm x WHERE x.recency_days > r.recency_days) / (SELECT n FROM b)))::INTEGER AS r_score,
       (1 + floor(5 * (SELECT count(*) FROM rfm x WHERE x.frequency < r.frequency) / (SELECT n FROM b)))::INTEGER AS f_score,
       (1 + floor(5 * (SELECT count(*) FROM rfm x WHERE x.monetary < r.monetary) / (SELECT n FROM b)))::INTEGER AS m_score
FROM rfm r
