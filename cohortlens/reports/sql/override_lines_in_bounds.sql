SELECT l.*, b.start_date, b.end_date FROM override_lines l
CROSS JOIN (SELECT DATE '2026-03-06' AS start_date, DATE '2026-03-20' AS end_date) b
WHERE CAST(l.created_date - INTERVAL 5 HOUR AS DATE) BETWEEN b.start_date AND b.end_date
