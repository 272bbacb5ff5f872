, per AS (SELECT item_id, category_id, count(*) AS n FROM clean GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY n DESC, category_id) AS rn,
                  sum(n) OVER (PARTITION BY item_id) AS n_rows, count(*) OVER (PARTITION BY item_id) AS n_categories FROM per)
SELECT item_id, n_rows::BIGINT AS n_rows, n_categories::BIGINT AS n_categories, category_id AS main_category_id,
       (n_rows - n)::BIGINT AS n_other_rows
FROM ranked WHERE rn = 1 AND n_categories >= 2
