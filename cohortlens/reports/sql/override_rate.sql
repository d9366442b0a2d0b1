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
),
lab AS (SELECT *, coalesce(s_client, 'Client Unknown') AS client, coalesce(s_unit, 'Business Unit Unknown') AS bu FROM la),
per AS (
  SELECT client, bu, agent, interaction_id, max(override) AS o, max(fmip_flag) AS f FROM lab
  WHERE client = 'Vantora' AND bu = 'Solutions' GROUP BY client, bu, agent, interaction_id
)
SELECT client, bu AS business_unit, agent AS expert_id, sum(o)::BIGINT AS num, sum(f)::BIGINT AS den,
  coalesce(round(CAST(CAST(sum(o) / nullif(sum(f), 0) AS VARCHAR) AS DECIMAL(38,12)), 3)::DOUBLE, 0) AS calc
FROM per GROUP BY client, bu, agent
