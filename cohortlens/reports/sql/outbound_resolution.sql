SELECT inbound_reservation_id, count(*) AS legs,
  sum(coalesce(interaction_time_outbound, 0) + coalesce(wrap_time_outbound, 0)
      + CASE WHEN disposition_action IN ('abandoned', 'resv_canceled') THEN abn_time_outbound ELSE 0 END)::BIGINT AS resolution_time
FROM outbound_links GROUP BY inbound_reservation_id
