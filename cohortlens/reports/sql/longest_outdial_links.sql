WITH ids AS (SELECT DISTINCT expert_id FROM roster WHERE expert_id IS NOT NULL),
pairs AS (
  SELECT t.*, g.expert_id, g.client, g.business_unit, g.recording_link, g.segstop AS tag_segstop,
         CAST(trunc((epoch_us(g.segstop) - epoch_us(t.outdial_segstart)) / 1000000.0) AS BIGINT) AS duration_seconds
  FROM transfers t JOIN call_tags g ON g.reservation_id = t.reservation_id
),
roster_ids AS (SELECT DISTINCT expert_id FROM roster WHERE expert_id IS NOT NULL),
q AS (
  SELECT * FROM pairs
  WHERE outdial_type = 'client' AND disposition = 'transfer' AND client = 'Vantora' AND business_unit = 'Solutions'
    AND event_date_cst BETWEEN DATE '2026-03-06' AND DATE '2026-03-20' AND recording_link IS NOT NULL AND duration_seconds >= 90
    AND expert_id IN (SELECT expert_id FROM ids)
),
links AS (
  SELECT expert_id, recording_link FROM (
    SELECT *, row_number() OVER (PARTITION BY expert_id ORDER BY duration_seconds DESC, event_date_cst DESC, outdial_segstart DESC, recording_link) AS rn FROM q
  ) WHERE rn = 1
)
SELECT * FROM links
