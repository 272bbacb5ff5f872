, firsts AS (SELECT user_id, min(event_date) AS first_date FROM cal GROUP BY user_id),
ud AS (SELECT DISTINCT user_id, event_date FROM cal)
SELECT ud.event_date,
       count(*) FILTER (WHERE ud.event_date = f.first_date)::BIGINT AS new_users,
       count(*) FILTER (WHERE ud.event_date <> f.first_date)::BIGINT AS returning_users,
       (count(*) FILTER (WHERE ud.event_date = f.first_date) / count(*))::DOUBLE AS new_share
FROM ud JOIN firsts f USING (user_id) GROUP BY ud.event_date
