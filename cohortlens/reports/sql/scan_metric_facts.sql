SELECT * FROM metric_facts
