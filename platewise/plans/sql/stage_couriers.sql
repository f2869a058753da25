-- The courier list (ordered by object_id, then source id) taken from offset 0.
SELECT CAST(row_number() OVER (ORDER BY object_id, id) AS BIGINT) AS id, object_id, object_value
FROM courier_feed
