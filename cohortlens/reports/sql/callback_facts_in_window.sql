SELECT * FROM metric_facts WHERE lower(metric) = 'callback rate' AND icp_client = 'PSS-Vantora' AND date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
