WITH legs AS (
  SELECT reservation_id, coalesce(interaction_tm_sec, 0) + coalesce(wrap_tm_sec, 0) AS t, 1 AS ib
  FROM call_segments WHERE direction = 'inbound'
  UNION ALL
  SELECT inbound_reservation_id, sum(coalesce(interaction_time_outbound, 0) + coalesce(wrap_time_outbound, 0)
      + CASE WHEN disposition_action IN ('abandoned', 'resv_canceled') THEN abn_time_outbound ELSE 0 END), 0
  FROM outbound_links GROUP BY inbound_reservation_id
)
SELECT reservation_id, sum(t)::BIGINT AS resolution_time, sum(ib)::BIGINT AS inbound_legs
FROM legs GROUP BY reservation_id HAVING sum(t) <= 28800 AND sum(ib) > 0
