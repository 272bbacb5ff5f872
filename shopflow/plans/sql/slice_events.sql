SELECT user_id, item_id, category_id, behavior, ts, amount FROM cal
WHERE event_date >= DATE '2025-03-10' AND event_date < DATE '2025-03-17'
  AND behavior IN ('cart', 'buy') AND category_id % 3 = 0
