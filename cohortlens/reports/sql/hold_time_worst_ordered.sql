WITH m AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'hold time' AND f.icp_client = 'PSS-Vantora'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
p AS (SELECT *, (rank() OVER (PARTITION BY 1 ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY 1, calc) + 1) / 2.0) / count(*) OVER (PARTITION BY 1) AS percentile FROM m WHERE den >= 1)
SELECT row_number() OVER (ORDER BY percentile, expert_id, site NULLS FIRST, metric, icp_client) AS position, *
FROM p WHERE percentile <= 0.9 ORDER BY position
