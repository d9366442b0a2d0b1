SELECT s.interaction_id, s.interaction_routing_key, s.event_date_cst, rk.routingrulekey, rk.startdate,
  rk.client, rk.business_unit, rk.subclient
FROM call_segments s LEFT JOIN routing_dim rk ON lower(s.interaction_routing_key) = lower(rk.routingrulekey)
  AND s.event_date_cst BETWEEN rk.startdate AND rk.enddate
WHERE s.event_date_cst BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
