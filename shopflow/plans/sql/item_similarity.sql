-- Cosine similarity of items over shared buyers (buyers of at most 500 items), top 20 per item.
, ui AS (SELECT DISTINCT user_id, item_id FROM clean WHERE behavior = 'buy')
, kept AS (SELECT * FROM ui WHERE user_id IN (SELECT user_id FROM ui GROUP BY user_id HAVING count(*) <= 500))
, users_of AS (SELECT item_id, count(*) AS n FROM kept GROUP BY item_id)
, pairs AS (
  SELECT a.item_id AS a, b.item_id AS b, count(*) AS common_users
  FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY 1, 2 HAVING count(*) >= 2
)
, scored AS (
  SELECT p.a AS item_id, p.b AS neighbor_id, p.common_users,
         p.common_users / sqrt(ua.n::DOUBLE * ub.n::DOUBLE) AS similarity
  FROM pairs p JOIN users_of ua ON ua.item_id = p.a JOIN users_of ub ON ub.item_id = p.b
)
SELECT * FROM (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id)::INTEGER AS rank,
         neighbor_id, common_users::BIGINT AS common_users, similarity
  FROM scored
) WHERE rank <= 20
