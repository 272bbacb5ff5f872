, carted AS (
  SELECT user_id, item_id, min(ts) AS carted FROM clean WHERE behavior = 'cart' GROUP BY user_id, item_id
), waits AS (
  SELECT c.user_id, c.item_id, count(b.ts) > 0 AS bought,
         epoch_us(coalesce(min(b.ts), TIMESTAMP '2025-04-14') - any_value(c.carted)) // 3600000000 AS hours
  FROM carted c LEFT JOIN clean b ON b.behavior = 'buy' AND b.user_id = c.user_id AND b.item_id = c.item_id AND b.ts >= c.carted
  GROUP BY c.user_id, c.item_id
), steps AS (
  SELECT h.hours, (SELECT count(*) FROM waits w WHERE w.hours >= h.hours) AS n_waiting, h.n_bought
  FROM (SELECT hours, count(*) AS n_bought FROM waits WHERE bought GROUP BY hours) h
)
SELECT hours::INTEGER AS hours, n_waiting::BIGINT AS n_waiting, n_bought::BIGINT AS n_bought,
       (SELECT product(1 - e.n_bought / e.n_waiting) FROM steps e WHERE e.hours <= s.hours) AS share_unbought
FROM steps s
