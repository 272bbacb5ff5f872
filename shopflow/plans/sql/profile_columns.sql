SELECT 'user_id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS n_null,
       count(DISTINCT user_id)::BIGINT AS n_distinct, CAST(min(user_id) AS VARCHAR) AS min_value, CAST(max(user_id) AS VARCHAR) AS max_value FROM behavior_log
UNION ALL SELECT 'item_id', count(*), count(*) FILTER (WHERE item_id IS NULL), count(DISTINCT item_id), CAST(min(item_id) AS VARCHAR), CAST(max(item_id) AS VARCHAR) FROM behavior_log
UNION ALL SELECT 'category_id', count(*), count(*) FILTER (WHERE category_id IS NULL), count(DISTINCT category_id), CAST(min(category_id) AS VARCHAR), CAST(max(category_id) AS VARCHAR) FROM behavior_log
UNION ALL SELECT 'behavior', count(*), count(*) FILTER (WHERE behavior IS NULL), count(DISTINCT behavior), min(behavior), max(behavior) FROM behavior_log
UNION ALL SELECT 'ts', count(*), count(*) FILTER (WHERE ts IS NULL), count(DISTINCT ts), CAST(min(ts) AS VARCHAR), CAST(max(ts) AS VARCHAR) FROM behavior_log
UNION ALL SELECT 'amount', count(*), count(*) FILTER (WHERE amount IS NULL), count(DISTINCT amount), CAST(min(amount) AS VARCHAR), CAST(max(amount) AS VARCHAR) FROM behavior_log
UNION ALL SELECT 'received_at', count(*), count(*) FILTER (WHERE received_at IS NULL), count(DISTINCT received_at),
       strftime(timezone('UTC', min(received_at)), '%Y-%m-%d %H:%M:%S.%f'), strftime(timezone('UTC', max(received_at)), '%Y-%m-%d %H:%M:%S.%f') FROM behavior_log
