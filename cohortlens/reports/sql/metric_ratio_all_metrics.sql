WITH m AS (
  SELECT lower(trim(f.metric)) AS metric_key, f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
  GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM m
