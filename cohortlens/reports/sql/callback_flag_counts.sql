WITH m AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'cancellation rate' AND f.icp_client = 'PSS-Vantora'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' 
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY 1 ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY 1, calc) + 1) / 2.0) / count(*) OVER (PARTITION BY 1) AS percentile FROM m WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))
),
cohort AS (
  SELECT expert_id, metric, icp_client, site, num, den, calc, percentile,
         '29' AS cohort, 'Cancel Rate Reduction' AS coaching_override,
         'https://reports.example.org/cancel' AS recording_link
  FROM ranked WHERE percentile >= 0.8
),
ids AS (SELECT DISTINCT expert_id FROM cohort WHERE expert_id IS NOT NULL),
cb AS (
  SELECT f.expert_id, f.metric, f.icp_client, f.site,
         sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'callback rate' AND f.icp_client = 'PSS-Vantora'
    AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' AND f.expert_id IN (SELECT expert_id FROM ids)
  GROUP BY f.expert_id, f.metric, f.icp_client, f.site
),
joined AS (
  SELECT c.*, b.metric AS callback__metric, b.icp_client AS callback__icp_client, b.site AS callback__site,
         b.num AS callback__num, b.den AS callback__den, b.calc AS callback__calc
  FROM cohort c LEFT JOIN cb b ON b.expert_id = c.expert_id
),
cand AS (
  SELECT expert_id, callback__calc AS calc FROM joined
  WHERE expert_id IS NOT NULL AND callback__calc IS NOT NULL AND callback__den IS NOT NULL AND callback__den >= 1
),
cand_ranked AS (SELECT expert_id, (rank() OVER (PARTITION BY 1 ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY 1, calc) + 1) / 2.0) / count(*) OVER (PARTITION BY 1) AS p FROM cand),
hit AS (SELECT DISTINCT expert_id FROM cand_ranked WHERE p >= 0.8),
flagged AS (
  SELECT j.*, (j.expert_id IN (SELECT expert_id FROM hit)) IS TRUE AS callback__is_outlier FROM joined j
)
SELECT callback__is_outlier, count(*) AS rows FROM flagged GROUP BY 1
