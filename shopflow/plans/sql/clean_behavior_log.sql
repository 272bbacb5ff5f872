SELECT user_id, item_id, category_id, behavior, ts, amount FROM clean
