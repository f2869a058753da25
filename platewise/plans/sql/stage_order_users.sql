-- Documents staged from an empty cursor, numbered in (update_ts, source id) order.
SELECT CAST(row_number() OVER (ORDER BY update_ts, id) AS BIGINT) AS id, object_id, object_value, update_ts
FROM user_docs
WHERE update_ts > TIMESTAMP '1970-01-01 00:00:00'
