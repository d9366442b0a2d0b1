WITH s AS (
  SELECT lower(trim(f.metric)) AS metric_key, f.icp_client, f.expert_id, sum(f.numerator) AS num, sum(f.denominator) AS den
  FROM metric_facts f LEFT JOIN pay_calendar c ON CAST(c.event_date AS DATE) = f.date
  WHERE f.date BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' AND (f.site IS NULL OR f.site NOT ILIKE '%trn%')
    AND lower(trim(f.metric)) IN ('talk time', 'hold time', 'cancellation rate', 'callback rate', 'sales per 100', 'resolution rate')
  GROUP BY ALL
),
r AS (
  SELECT *, coalesce(round(CAST(CAST(num / den AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc FROM s WHERE den >= 10
),
p AS (
  SELECT *, (rank() OVER (PARTITION BY icp_client, metric_key ORDER BY calc) - 1
             + (count(*) OVER (PARTITION BY icp_client, metric_key, calc) + 1) / 2.0)
            / count(*) OVER (PARTITION BY icp_client, metric_key) AS percentile
  FROM r
)
SELECT icp_client, expert_id,
  max(calc) FILTER (metric_key = 'talk time') AS talk_time, max(percentile) FILTER (metric_key = 'talk time') AS talk_time_percentile,
  max(calc) FILTER (metric_key = 'hold time') AS hold_time, max(percentile) FILTER (metric_key = 'hold time') AS hold_time_percentile,
  max(calc) FILTER (metric_key = 'cancellation rate') AS cancellation_rate,
  max(percentile) FILTER (metric_key = 'cancellation rate') AS cancellation_rate_percentile,
  max(calc) FILTER (metric_key = 'callback rate') AS callback_rate,
  max(percentile) FILTER (metric_key = 'callback rate') AS callback_rate_percentile,
  max(calc) FILTER (metric_key = 'sales per 100') AS sales_per_100,
  max(percentile) FILTER (metric_key = 'sales per 100') AS sales_per_100_percentile,
  max(calc) FILTER (metric_key = 'resolution rate') AS resolution_rate,
  max(percentile) FILTER (metric_key = 'resolution rate') AS resolution_rate_percentile,
  coalesce(list(metric_key ORDER BY metric_key) FILTER (
    CASE WHEN metric_key IN ('sales per 100', 'resolution rate') THEN percentile <= 0.2 ELSE percentile >= 0.8 END), []) AS weak_in
FROM p GROUP BY icp_client, expert_id
