-- Every row of each order key that has a row above the middle staged id.
WITH c AS (SELECT (min(id) + max(id)) // 2 AS cut FROM order_docs),
changed AS (SELECT DISTINCT object_id FROM order_docs, c WHERE id > c.cut)
SELECT id, object_id, update_ts FROM order_docs WHERE object_id IN (SELECT object_id FROM changed)
