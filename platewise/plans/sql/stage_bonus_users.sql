-- A first load stages every bonus-system user row unchanged.
SELECT id, order_user_id FROM bonus_users WHERE id > 0
