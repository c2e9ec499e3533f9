-- Every country and state with country-state, NULL when a part is NULL.
SELECT DISTINCT country, state, country || '-' || state AS joined FROM order_lines
