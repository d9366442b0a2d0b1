SELECT expert_id, date,
  round(CAST(CAST(numerator / nullif(denominator, 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE AS ratio3,
  round(CAST(CAST(numerator / nullif(denominator, 0) AS VARCHAR) AS DECIMAL(38,12)), 0)::DOUBLE AS ratio0,
  CAST(sign(numerator - denominator) AS INTEGER) AS sign_gap
FROM metric_facts
