SELECT interaction_id, lower(trim(interaction_routing_key)) AS key_norm, substr(interaction_routing_key, 1, 3) AS key_code,
  CASE WHEN strpos(interaction_routing_key, '_') > 0 AND length(interaction_routing_key) > strpos(interaction_routing_key, '_')
       THEN substr(interaction_routing_key, strpos(interaction_routing_key, '_') + 1, 1) END AS unit_letter,
  answering_id || '-' || strftime(event_date_cst, '%Y-%m-%d') AS agent_day_key
FROM call_segments
