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
p AS (SELECT *, (rank() OVER (PARTITION BY week_end ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY week_end, calc) + 1) / 2.0) / count(*) OVER (PARTITION BY week_end) AS percentile FROM m WHERE den >= 1 AND (site IS NULL OR NOT regexp_matches(site, 'trn', 'i'))),
a AS (
  SELECT w.week_end, f.expert_id,
    coalesce(sum(f.numerator) FILTER (f.date <= w.week_end), 0) AS n0, coalesce(sum(f.denominator) FILTER (f.date <= w.week_end), 0) AS d0,
    coalesce(sum(f.numerator) FILTER (f.date > w.week_end), 0) AS n1, coalesce(sum(f.denominator) FILTER (f.date > w.week_end), 0) AS d1
  FROM metric_facts f JOIN weeks w ON f.date BETWEEN w.week_end - 14 AND w.week_end + 15
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'cancellation rate' AND f.icp_client = 'PSS-Vantora' AND f.expert_id IS NOT NULL
    AND (f.site IS NULL OR NOT regexp_matches(f.site, 'trn', 'i'))
  GROUP BY 1, 2
)
SELECT week_end, (week_end, expert_id) IN (SELECT (week_end, expert_id) FROM p WHERE percentile >= 0.8 AND expert_id IS NOT NULL) AS picked,
  count(*) AS agents,
  coalesce(round(CAST(CAST(sum(n0) / nullif(sum(d0), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc_before,
  coalesce(round(CAST(CAST(sum(n1) / nullif(sum(d1), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc_after,
  count(*) FILTER (coalesce(round(CAST(CAST(n1 / nullif(d1, 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) < coalesce(round(CAST(CAST(n0 / nullif(d0, 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0)) AS improved
FROM a WHERE d0 >= 1 AND d1 >= 1 GROUP BY 1, 2
