WITH lines AS (
  SELECT *, CAST(created_date - INTERVAL 5 HOUR AS DATE) AS d FROM override_lines
  WHERE trim(created_by) <> 'Web'
    AND CAST(created_date - INTERVAL 5 HOUR AS DATE) BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
),
la AS (
  SELECT l.*, s.expert_id AS staging_expert_id, s.client AS s_client, s.business_unit AS s_unit,
         ro.expert_id AS roster_expert_id, coalesce(s.expert_id, ro.expert_id) AS agent
  FROM lines l
  LEFT JOIN override_staging s ON s.interaction_line_id = l.interaction_line_id
  LEFT JOIN roster ro ON lower(trim(ro.win_auth)) = lower(trim(l.created_by))
       AND ro.hire_dt <= coalesce(s.segdate, l.d) AND coalesce(s.segdate, l.d) <= ro.term_dt
)
SELECT interaction_line_id, created_by, staging_expert_id, roster_expert_id, agent AS expert_id FROM la
