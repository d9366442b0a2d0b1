WITH m1 AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'callback rate' AND f.icp_client = 'PSS-Vantora'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
m2 AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'hold time' AND f.icp_client = 'PSS-Vantora'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
m3 AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'talk time' AND f.icp_client = 'Altiva'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
m4 AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'resolution rate' AND f.icp_client = 'Meridio Care'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
m5 AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'sales per 100' AND f.icp_client = 'Kestrel'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
e AS (
  SELECT 'callback' AS job, * FROM m1 WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))
  UNION ALL SELECT 'hold', * FROM m2 WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))
  UNION ALL SELECT 'talk', * FROM m3 WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))
  UNION ALL SELECT 'resolve', * FROM m4 WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))
  UNION ALL SELECT 'sales', * FROM m5 WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))
),
p AS (SELECT *, (rank() OVER (PARTITION BY job ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY job, calc) + 1) / 2.0) / count(*) OVER (PARTITION BY job) AS percentile FROM e WHERE job <> 'sales'),
batch AS (
  SELECT job, expert_id, metric, icp_client, site, num, den, calc, percentile,
         CASE job WHEN 'callback' THEN '1' WHEN 'hold' THEN '2' WHEN 'talk' THEN '3' ELSE '4' END AS cohort,
         '' AS coaching_override, '' AS recording_link
  FROM p WHERE (job IN ('callback', 'hold') AND percentile >= 0.8) OR (job = 'talk' AND percentile >= 0.75)
            OR (job = 'resolve' AND percentile <= 0.25)
  UNION ALL
  SELECT job, expert_id, metric, icp_client, site, num, den, calc, NULL::DOUBLE, '5', '', ''
  FROM e WHERE job = 'sales' AND calc >= 0.2
)
SELECT * FROM batch
