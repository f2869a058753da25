-- Cursor of every feed after one first load: ids, epoch microseconds, a record count, epoch seconds.
SELECT 'bonussystem_users' AS table_name, CAST(max(id) AS BIGINT) AS cut_param FROM bonus_users HAVING count(*) > 0
UNION ALL SELECT 'bonussystem_ranks', CAST(max(id) AS BIGINT) FROM bonus_ranks HAVING count(*) > 0
UNION ALL SELECT 'bonussystem_events', CAST(max(id) AS BIGINT) FROM bonus_outbox HAVING count(*) > 0
UNION ALL SELECT 'ordersystem_users', CAST(max(epoch_us(update_ts)) AS BIGINT) FROM user_docs HAVING count(*) > 0
UNION ALL SELECT 'ordersystem_restaurants', CAST(max(epoch_us(update_ts)) AS BIGINT) FROM restaurant_docs HAVING count(*) > 0
UNION ALL SELECT 'ordersystem_orders', CAST(max(epoch_us(update_ts)) AS BIGINT) FROM order_docs HAVING count(*) > 0
UNION ALL SELECT 'deliverysystem_couriers', CAST(count(*) AS BIGINT) FROM courier_feed HAVING count(*) > 0
UNION ALL SELECT 'deliverysystem_deliveries', CAST(max(floor(epoch_us(update_ts) / 1000000)) AS BIGINT) FROM delivery_feed HAVING count(*) > 0
