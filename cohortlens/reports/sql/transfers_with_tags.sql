WITH pairs AS (
  SELECT t.*, g.expert_id, g.client, g.business_unit, g.recording_link, g.segstop AS tag_segstop,
         CAST(trunc((epoch_us(g.segstop) - epoch_us(t.outdial_segstart)) / 1000000.0) AS BIGINT) AS duration_seconds
  FROM transfers t JOIN call_tags g ON g.reservation_id = t.reservation_id
)
SELECT reservation_id, interaction_id, expert_id, outdial_segstart, tag_segstop AS segstop, duration_seconds
FROM pairs WHERE duration_seconds >= 90
