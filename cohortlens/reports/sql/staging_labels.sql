SELECT interaction_line_id, coalesce(client, 'Client Unknown') AS client_label,
  coalesce(business_unit, 'Business Unit Unknown') AS unit_label, CASE WHEN expert_id IS NOT NULL THEN 1 ELSE 0 END AS has_agent,
  segdate AS segdate_or_none FROM override_staging
