WITH routes AS (
  SELECT s.rowid AS id, count(r.routingrulekey) AS found
  FROM (SELECT row_number() OVER () AS rowid, * FROM call_segments) s
  LEFT JOIN routing_dim r ON upper(r.routingrulekey) = upper(s.interaction_routing_key) AND s.event_date_cst BETWEEN r.startdate AND r.enddate
  GROUP BY 1
),
tags AS (SELECT reservation_id, count(*) AS found FROM call_tags GROUP BY 1)
SELECT 'metric_facts' AS source_table, 'repeated' AS check, (SELECT count(*) FROM metric_facts) AS rows_checked,
  (SELECT count(*) FROM metric_facts) - (SELECT count(*) FROM (SELECT DISTINCT * FROM metric_facts)) AS rows_found
UNION ALL SELECT 'metric_facts', 'doubled day', count(*), count(*) FILTER (date IN (
  SELECT CAST(event_date AS DATE) FROM pay_calendar WHERE event_date IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) FROM metric_facts
UNION ALL SELECT 'metric_facts', 'padded metric', count(*), count(*) FILTER (metric LIKE ' %' OR metric LIKE '% ') FROM metric_facts
UNION ALL SELECT 'metric_facts', 'empty denominator', count(*), count(*) FILTER (denominator IS NULL OR denominator = 0) FROM metric_facts
UNION ALL SELECT 'call_segments', 'repeated', (SELECT count(*) FROM call_segments),
  (SELECT count(*) FROM call_segments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_segments))
UNION ALL SELECT 'call_segments', 'no route', count(*), count(*) FILTER (found = 0) FROM routes
UNION ALL SELECT 'call_segments', 'several routes', count(*), count(*) FILTER (found > 1) FROM routes
UNION ALL SELECT 'call_segments', 'several tags', count(*), count(*) FILTER (found > 1) FROM call_segments LEFT JOIN tags USING (reservation_id)
UNION ALL SELECT 'transfers', 'repeated', (SELECT count(*) FROM transfers),
  (SELECT count(*) FROM transfers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers))
UNION ALL SELECT 'transfers', 'no tag', count(*), count(*) FILTER (found IS NULL) FROM transfers LEFT JOIN tags USING (reservation_id)
UNION ALL SELECT 'transfers', 'several tags', count(*), count(*) FILTER (found > 1) FROM transfers LEFT JOIN tags USING (reservation_id)
