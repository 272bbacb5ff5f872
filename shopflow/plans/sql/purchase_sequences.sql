, days AS (SELECT DISTINCT user_id, category_id, event_date AS day FROM cal WHERE behavior = 'buy'),
buyers AS (SELECT count(DISTINCT user_id) AS n FROM days)
SELECT categories, n_buyers::BIGINT AS n_buyers, n_buyers / (SELECT n FROM buyers) AS support, n_buyers / n_before AS next_rate
FROM (
  WITH RECURSIVE followers AS (
    SELECT user_id, categories, done, n_buyers, n_before FROM (
      SELECT user_id, [category_id] AS categories, min(day) AS done,
             count(*) OVER (PARTITION BY category_id) AS n_buyers, 0::BIGINT AS n_before
      FROM days GROUP BY user_id, category_id)
    WHERE n_buyers >= 5 AND n_buyers * 200 >= (SELECT n FROM buyers)
    UNION ALL
    SELECT user_id, categories, done, n_buyers, n_before FROM (
      SELECT f.user_id, list_append(f.categories, d.category_id) AS categories, min(d.day) AS done,
             count(*) OVER (PARTITION BY list_append(f.categories, d.category_id)) AS n_buyers, any_value(f.n_buyers) AS n_before
      FROM followers f JOIN days d ON d.user_id = f.user_id AND d.day > f.done
      GROUP BY f.user_id, list_append(f.categories, d.category_id))
    WHERE n_buyers >= 5 AND n_buyers * 200 >= (SELECT n FROM buyers)
  )
  SELECT DISTINCT categories, n_buyers, n_before FROM followers WHERE len(categories) >= 2
)
