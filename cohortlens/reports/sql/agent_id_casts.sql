WITH ids AS (SELECT DISTINCT answering_id FROM call_segments WHERE answering_id IS NOT NULL),
c AS (SELECT answering_id, CASE WHEN regexp_full_match(answering_id, '[0-9]+') THEN try_cast(answering_id AS INTEGER) END AS as_int FROM ids)
SELECT answering_id, as_int, CAST(as_int AS VARCHAR) AS as_text, CAST(as_int AS DOUBLE) AS as_double FROM c
