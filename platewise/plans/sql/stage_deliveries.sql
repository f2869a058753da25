-- Delivery records from epoch second 0, numbered in list order (update_ts, source id).
SELECT CAST(row_number() OVER (ORDER BY update_ts, id) AS BIGINT) AS id, object_id, object_value, update_ts
FROM delivery_feed
WHERE update_ts >= TIMESTAMP '1970-01-01 00:00:00'
