, per_user AS (
  SELECT user_id, min(event_date) AS first_date, min(event_date) FILTER (WHERE behavior = 'buy') AS first_buy
  FROM cal GROUP BY user_id
),
last AS (SELECT max(event_date) AS d FROM cal)
SELECT first_date AS cohort_date, count(*)::BIGINT AS cohort_size,
       CASE WHEN first_date + 6 <= (SELECT d FROM last)
            THEN count(*) FILTER (WHERE first_buy <= first_date + 6) END::BIGINT AS n_converted,
       CASE WHEN first_date + 6 <= (SELECT d FROM last)
            THEN count(*) FILTER (WHERE first_buy <= first_date + 6) / count(*) END::DOUBLE AS rate
FROM per_user GROUP BY first_date
