-- A first load stages every outbox event unchanged.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox WHERE id > 0
