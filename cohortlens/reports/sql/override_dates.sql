SELECT l.interaction_line_id, l.created_date - INTERVAL 5 HOUR AS shifted,
  CAST(l.created_date - INTERVAL 5 HOUR AS DATE) AS shifted_date,
  strftime(CAST(l.created_date - INTERVAL 5 HOUR AS DATE), '%Y-%m-%d') AS date_text,
  CAST(trunc((epoch_us(date_trunc('day', l.created_date) + INTERVAL 1 DAY) - epoch_us(l.created_date)) / 1000000.0) AS BIGINT) AS seconds_to_midnight,
  CAST(s.segdate - CAST(l.created_date - INTERVAL 5 HOUR AS DATE) AS INTEGER) AS days_to_segdate
FROM override_lines l JOIN override_staging s ON s.interaction_line_id = l.interaction_line_id
