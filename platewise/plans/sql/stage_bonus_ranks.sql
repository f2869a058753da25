-- A first load stages every loyalty rank unchanged.
SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks WHERE id > 0
