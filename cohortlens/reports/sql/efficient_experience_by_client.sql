WITH jobs(job, calls_of) AS (
  VALUES ('PSS-Vantora', 'Vantora'), ('Altiva', 'Altiva'), ('Meridio Care', 'Meridio'), ('Kestrel', 'Kestrel Home')
),
talk AS (
  SELECT j.job, f.expert_id, f.metric, f.icp_client, f.site, sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM jobs j JOIN metric_facts f ON f.icp_client = j.job
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'talk time' AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
  GROUP BY ALL
),
resolved AS (
  SELECT j.job, f.expert_id, f.metric, f.icp_client, f.site, sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM jobs j JOIN metric_facts f ON f.icp_client = j.job
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'resolution rate' AND f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
  GROUP BY ALL
),
ranked AS (
  SELECT *, (rank() OVER (PARTITION BY job ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY job, calc) + 1) / 2.0)
            / count(*) OVER (PARTITION BY job) AS percentile
  FROM talk WHERE den >= 10 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))
),
joined AS (
  SELECT t.*, r.metric AS r_metric, r.icp_client AS r_client, r.site AS r_site, r.num AS r_num, r.den AS r_den, r.calc AS r_calc
  FROM ranked t LEFT JOIN resolved r USING (job, expert_id) WHERE t.percentile >= 0.5
),
candidates AS (
  SELECT job, expert_id, (rank() OVER (PARTITION BY job ORDER BY r_calc) - 1 + (count(*) OVER (PARTITION BY job, r_calc) + 1) / 2.0)
                         / count(*) OVER (PARTITION BY job) AS p
  FROM joined WHERE expert_id IS NOT NULL AND r_calc IS NOT NULL AND r_den >= 1
),
kept AS (SELECT * FROM joined SEMI JOIN (SELECT * FROM candidates WHERE p <= 0.5) USING (job, expert_id)),
calls AS (
  SELECT j.job, g.expert_id, g.recording_link, s.event_date_cst, s.segstart, date_sub('second', s.segstart, s.segstop) AS talk
  FROM call_segments s JOIN call_tags g USING (reservation_id)
  JOIN jobs j ON g.client = j.calls_of AND g.business_unit = 'Solutions'
  WHERE s.event_date_cst BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' AND g.recording_link IS NOT NULL
),
links AS (
  SELECT job, expert_id, recording_link FROM calls WHERE talk >= 1500
  QUALIFY row_number() OVER (PARTITION BY job, expert_id ORDER BY talk DESC, event_date_cst DESC, segstart DESC, recording_link) = 1
)
SELECT k.job, k.expert_id, metric, icp_client, site, percentile, '12' AS cohort, 'Efficient Experience' AS coaching_override,
       l.recording_link, r_metric AS resolve__metric, r_client AS resolve__icp_client, r_site AS resolve__site,
       r_num AS resolve__num, r_den AS resolve__den, r_calc AS resolve__calc, true AS resolve__is_outlier,
       num AS primary__num, den AS primary__den, calc AS primary__calc, r_num AS num, r_den AS den, r_calc AS calc
FROM kept k LEFT JOIN links l ON l.job = k.job AND l.expert_id = k.expert_id
