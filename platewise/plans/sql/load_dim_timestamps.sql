-- One calendar row per distinct staged order or delivery instant, numbered by time.
WITH t AS (
  SELECT update_ts AS ts FROM order_docs UNION SELECT update_ts FROM delivery_feed
)
SELECT CAST(row_number() OVER (ORDER BY ts) AS BIGINT) AS id, ts,
       CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month,
       CAST(day(ts) AS SMALLINT) AS day, strftime(ts, '%H:%M:%S.%f') AS time, CAST(ts AS DATE) AS date
FROM t
