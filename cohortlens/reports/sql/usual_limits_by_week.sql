WITH weeks AS (
  SELECT CAST(w AS DATE) AS week_end FROM range(DATE '2026-01-16', DATE '2026-07-04', INTERVAL 7 DAY) t(w)
),
m AS (
  SELECT w.week_end, f.expert_id, f.metric AS written, f.icp_client, f.site, sum(f.denominator) AS den,
         coalesce(round(CAST(CAST(sum(f.numerator) / nullif(sum(f.denominator), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
  FROM metric_facts f JOIN weeks w ON f.date BETWEEN w.week_end - 14 AND w.week_end
  LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  GROUP BY 1, 2, 3, 4, 5
),
v AS (SELECT *, lower(written) AS metric FROM m WHERE den >= 10 AND (site IS NULL OR site NOT ILIKE '%trn%')),
p AS (
  SELECT *, (rank() OVER (PARTITION BY week_end, icp_client, metric ORDER BY calc) - 1
             + (count(*) OVER (PARTITION BY week_end, icp_client, metric, calc) + 1) / 2.0)
            / count(*) OVER (PARTITION BY week_end, icp_client, metric) AS percentile
  FROM v
)
SELECT week_end, icp_client, metric, limit_pct,
  count(DISTINCT expert_id) FILTER (percentile >= limit_pct / 100) AS agents_up, min(calc) FILTER (percentile >= limit_pct / 100) AS value_up,
  count(DISTINCT expert_id) FILTER (percentile <= limit_pct / 100) AS agents_down, max(calc) FILTER (percentile <= limit_pct / 100) AS value_down
FROM p, (VALUES (25), (50), (66), (75), (80)) l(limit_pct)
GROUP BY ALL
