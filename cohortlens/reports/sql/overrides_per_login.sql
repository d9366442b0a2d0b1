WITH f AS (
  SELECT lower(trim(created_by)) AS login, interaction_id, max(override) AS o, max(fmip_flag) AS fl
  FROM override_lines GROUP BY 1, 2
)
SELECT login, count(*) AS interactions, sum(o)::BIGINT AS overrides, sum(fl)::BIGINT AS flagged FROM f GROUP BY login
