SELECT expert_id, icp_client, sum(numerator) AS num, sum(denominator) AS den,
       coalesce(round(CAST(CAST(sum(numerator) / nullif(sum(denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
FROM metric_facts WHERE lower(metric) = 'callback rate' GROUP BY expert_id, icp_client
