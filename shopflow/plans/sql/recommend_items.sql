-- Item-based filtering: per buyer, ten unbought items scored by summed similarity to bought items.
, ui AS (SELECT DISTINCT user_id, item_id FROM clean WHERE behavior = 'buy')
, kept AS (SELECT * FROM ui WHERE user_id IN (SELECT user_id FROM ui GROUP BY user_id HAVING count(*) <= 500))
, users_of AS (SELECT item_id, count(*) AS n FROM kept GROUP BY item_id)
, pairs AS (
  SELECT a.item_id AS a, b.item_id AS b, count(*) AS common_users
  FROM kept a JOIN kept b ON a.user_id = b.user_id AND a.item_id <> b.item_id
  GROUP BY 1, 2 HAVING count(*) >= 2
)
, scored AS (
  SELECT p.a AS item_id, p.b AS neighbor_id,
         p.common_users / sqrt(ua.n::DOUBLE * ub.n::DOUBLE) AS similarity
  FROM pairs p JOIN users_of ua ON ua.item_id = p.a JOIN users_of ub ON ub.item_id = p.b
)
, sim AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id) AS r FROM scored
  ) WHERE r <= 20
)
, cand AS (
  SELECT u.user_id, s.neighbor_id AS item_id, sum(s.similarity::DECIMAL(38, 18)) AS score
  FROM ui u JOIN sim s ON s.item_id = u.item_id
  WHERE NOT EXISTS (SELECT 1 FROM ui o WHERE o.user_id = u.user_id AND o.item_id = s.neighbor_id)
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS rank,
         item_id, score::DOUBLE AS score
  FROM cand
) WHERE rank <= 10
