WITH f AS (SELECT reservation_id, min(segstart) AS ms FROM call_segments GROUP BY reservation_id),
t AS (SELECT s.reservation_id, min(s.interaction_id) AS iid FROM call_segments s JOIN f ON f.reservation_id = s.reservation_id AND s.segstart = f.ms GROUP BY s.reservation_id),
a AS (SELECT DISTINCT s.reservation_id, s.answering_id, s.interaction_routing_key FROM call_segments s JOIN t ON t.reservation_id = s.reservation_id AND s.interaction_id = t.iid JOIN f ON f.reservation_id = s.reservation_id AND s.segstart = f.ms)
SELECT c.reservation_id, min(c.segstart) AS first_segstart, min(c.event_date_cst) AS first_date,
  any_value(a.answering_id) AS first_answering_id, any_value(a.interaction_routing_key) AS first_routing_key,
  count(DISTINCT c.interaction_id) AS segments
FROM call_segments c JOIN a ON a.reservation_id = c.reservation_id GROUP BY c.reservation_id
