WITH pairs AS (
  SELECT t.*, g.expert_id, g.client, g.business_unit, g.recording_link, g.segstop AS tag_segstop,
         CAST(trunc((epoch_us(g.segstop) - epoch_us(t.outdial_segstart)) / 1000000.0) AS BIGINT) AS duration_seconds
  FROM transfers t JOIN call_tags g ON g.reservation_id = t.reservation_id
)
SELECT expert_id, sum(duration_seconds)::BIGINT AS total_seconds, count(dialed_number)::BIGINT AS dialed_count,
  coalesce(round(CAST(CAST(sum(duration_seconds) / nullif(count(dialed_number), 0) AS VARCHAR) AS DECIMAL(38,12)), 0)::DOUBLE, 0) AS mean_seconds
FROM pairs WHERE outdial_type = 'client' AND disposition = 'transfer' GROUP BY expert_id
