WITH weeks AS (
  SELECT CAST(w AS DATE) AS week_end FROM range(DATE '2026-01-16', DATE '2026-07-04', INTERVAL 7 DAY) t(w)
),
facts AS (
  SELECT 'as run' AS version, f.expert_id, f.metric, f.site, f.date, f.numerator, f.denominator
  FROM metric_facts f LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE lower(f.metric) = 'cancellation rate' AND f.icp_client = 'PSS-Vantora'
  UNION ALL
  SELECT 'clean', expert_id, lower(trim(metric)), site, date, numerator, denominator
  FROM (SELECT DISTINCT * FROM metric_facts) WHERE lower(trim(metric)) = 'cancellation rate' AND icp_client = 'PSS-Vantora'
),
m AS (
  SELECT version, w.week_end, expert_id, metric, site, sum(denominator) AS den,
         coalesce(round(CAST(CAST(sum(numerator) / nullif(sum(denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM facts f JOIN weeks w ON f.date BETWEEN w.week_end - 14 AND w.week_end
  GROUP BY ALL
),
p AS (
  SELECT *, (rank() OVER (PARTITION BY version, week_end ORDER BY calc) - 1 + (count(*) OVER (PARTITION BY version, week_end, calc) + 1) / 2.0)
            / count(*) OVER (PARTITION BY version, week_end) AS percentile
  FROM m WHERE den >= 1 AND (site IS NULL OR site NOT ILIKE '%trn%')
),
a AS (
  SELECT week_end, expert_id, max(percentile) FILTER (version = 'as run') AS percentile_as_run,
         max(percentile) FILTER (version = 'clean') AS percentile_clean
  FROM p GROUP BY ALL
)
SELECT week_end, expert_id, CASE WHEN coalesce(percentile_as_run, 0) >= 0.8 THEN 'as run' ELSE 'clean' END AS found_in,
  percentile_as_run, percentile_clean
FROM a WHERE (coalesce(percentile_as_run, 0) >= 0.8) <> (coalesce(percentile_clean, 0) >= 0.8)
