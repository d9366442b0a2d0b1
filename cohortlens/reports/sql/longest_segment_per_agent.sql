WITH s AS (
  SELECT *, CAST(trunc((epoch_us(segstop) - epoch_us(segstart)) / 1000000.0) AS BIGINT) AS talk_seconds FROM call_segments
)
SELECT answering_id, interaction_id, reservation_id, talk_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY answering_id ORDER BY talk_seconds DESC, event_date_cst DESC, segstart DESC, interaction_id) AS rn FROM s
) WHERE rn = 1
