WITH weeks AS (
  SELECT CAST(w AS DATE) AS week_end FROM range(DATE '2026-01-16', DATE '2026-07-04', INTERVAL 7 DAY) t(w)
),
m AS (
  SELECT w.week_end, f.expert_id, f.metric, f.icp_client, f.site, sum(f.numerator) AS num, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f JOIN weeks w ON f.date BETWEEN w.week_end - 14 AND w.week_end
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'cancellation rate' AND f.icp_client = 'PSS-Vantora'
  GROUP BY 1, 2, 3, 4, 5
),
p AS (SELECT *, (rank() OVER (PARTITION BY week_end ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY week_end, calc) + 1) / 2.0) / count(*) OVER (PARTITION BY week_end) AS percentile FROM m WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i')))
SELECT week_end, expert_id, metric, icp_client, site, num, den, calc, percentile,
  CAST(29 + (week_end - DATE '2026-01-16') // 7 AS VARCHAR) AS cohort, 'Cancel Rate Reduction' AS coaching_override,
  'https://reports.example.org/cancel' AS recording_link
FROM p WHERE percentile >= 0.8
