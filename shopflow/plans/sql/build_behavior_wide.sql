SELECT user_id, item_id, category_id, behavior, ts, amount, event_date, week_start, weekday, hour,
       (behavior = 'pv')::INTEGER AS is_pv, (behavior = 'fav')::INTEGER AS is_fav,
       (behavior = 'cart')::INTEGER AS is_cart, (behavior = 'buy')::INTEGER AS is_buy
FROM cal
