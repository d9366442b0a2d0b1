WITH pairs AS (
  SELECT t.*, g.expert_id, g.client, g.business_unit, g.recording_link, g.segstop AS tag_segstop,
         CAST(trunc((epoch_us(g.segstop) - epoch_us(t.outdial_segstart)) / 1000000.0) AS BIGINT) AS duration_seconds
  FROM transfers t JOIN call_tags g ON g.reservation_id = t.reservation_id
)
SELECT expert_id, client, business_unit, NULL::VARCHAR AS site, sum(duration_seconds)::BIGINT AS num,
  count(dialed_number)::BIGINT AS den,
  coalesce(round(CAST(CAST(sum(duration_seconds) / nullif(count(dialed_number), 0) AS VARCHAR) AS DECIMAL(38,12)), 0)::DOUBLE, 0) AS calc
FROM pairs
WHERE outdial_type = 'client' AND disposition = 'transfer' AND client = 'Vantora' AND business_unit = 'Solutions'
  AND event_date_cst BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
GROUP BY expert_id, client, business_unit
