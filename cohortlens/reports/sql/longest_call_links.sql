WITH ids AS (SELECT DISTINCT expert_id FROM roster WHERE expert_id IS NOT NULL),
q AS (
  SELECT g.expert_id, g.recording_link, s.event_date_cst, s.segstart,
         CAST(trunc((epoch_us(s.segstop) - epoch_us(s.segstart)) / 1000000.0) AS BIGINT) AS talk
  FROM call_segments s JOIN call_tags g ON g.reservation_id = s.reservation_id
  WHERE g.client = 'Vantora' AND g.business_unit = 'Solutions' AND s.event_date_cst BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
    AND g.recording_link IS NOT NULL AND g.expert_id IN (SELECT expert_id FROM ids)
),
links AS (
  SELECT expert_id, recording_link FROM (
    SELECT *, row_number() OVER (PARTITION BY expert_id ORDER BY talk DESC, event_date_cst DESC, segstart DESC, recording_link) AS rn
    FROM q WHERE talk >= 90
  ) WHERE rn = 1
)
SELECT * FROM links
