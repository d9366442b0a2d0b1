SELECT f.*, c.event_date FROM metric_facts f LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date WHERE lower(f.metric) = 'callback rate' AND f.icp_client = 'PSS-Vantora' AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
