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
pairs AS (
  SELECT t.*, g.expert_id, g.client, g.business_unit, g.recording_link, g.segstop AS tag_segstop,
         CAST(trunc((epoch_us(g.segstop) - epoch_us(t.outdial_segstart)) / 1000000.0) AS BIGINT) AS duration_seconds
  FROM transfers t JOIN call_tags g ON g.reservation_id = t.reservation_id
),

q AS (
  SELECT * FROM pairs
  WHERE outdial_type = 'client' AND disposition = 'transfer' AND client = 'Vantora' AND business_unit = 'Solutions'
    AND event_date_cst BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' AND recording_link IS NOT NULL AND duration_seconds >= 90
    AND expert_id IN (SELECT expert_id FROM ids)
),
links AS (
  SELECT expert_id, recording_link FROM (
    SELECT *, row_number() OVER (PARTITION BY expert_id ORDER BY duration_seconds DESC, event_date_cst DESC, outdial_segstart DESC, recording_link) AS rn FROM q
  ) WHERE rn = 1
)
SELECT c.expert_id, c.metric, c.icp_client, c.site, c.num, c.den, c.calc, c.percentile, c.cohort, c.coaching_override,
       l.recording_link
FROM cohort c LEFT JOIN links l ON l.expert_id = c.expert_id
