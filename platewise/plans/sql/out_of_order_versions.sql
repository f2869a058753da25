-- Rows staged after a row with a newer update_ts, and how far behind, in microseconds.
WITH rows AS (
  SELECT 'user_docs' AS table_name, id, object_id, update_ts FROM user_docs
  UNION ALL SELECT 'restaurant_docs', id, object_id, update_ts FROM restaurant_docs
  UNION ALL SELECT 'order_docs', id, object_id, update_ts FROM order_docs
  UNION ALL SELECT 'delivery_feed', id, object_id, update_ts FROM delivery_feed
), marked AS (
  SELECT *, max(update_ts) OVER (PARTITION BY table_name ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM rows
)
SELECT table_name, id, object_id, update_ts, CAST(epoch_us(newest) - epoch_us(update_ts) AS BIGINT) AS behind_us
FROM marked WHERE newest > update_ts
