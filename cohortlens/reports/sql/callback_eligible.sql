WITH m AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'callback rate' AND f.icp_client = 'PSS-Vantora'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
)
SELECT * FROM m WHERE (site IS NULL OR NOT regexp_matches(site, 'trn', 'i')) AND (site IS NULL OR site <> 'Remote')
