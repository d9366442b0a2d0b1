WITH ev AS (
  SELECT feed, ingest_date, payload['Time'] AS time_text,
         coalesce(payload['Identities_ReservationSid'], payload['Identities_SessionId']) AS call_id,
         payload['ExtraData_behavior'] AS behavior, payload['Name'] AS name,
         try_cast(payload['Time'] AS TIMESTAMPTZ) AS instant
  FROM behavior_events
)
SELECT call_id AS reservation_id, count(*) AS events,
  max(CASE WHEN behavior = 'ASK_SALE' THEN 1 ELSE 0 END)::INT AS ask_for_the_sale,
  max(CASE WHEN behavior = 'COVERAGE' THEN 1 ELSE 0 END)::INT AS examples_of_coverage,
  max(CASE WHEN behavior = 'DISCOVERY_QUESTION' THEN 1 ELSE 0 END)::INT AS discovery_questions,
  max(CASE WHEN behavior = 'TRANSITION' THEN 1 ELSE 0 END)::INT AS transition_statement,
  max(CASE WHEN behavior = 'BILLING' THEN 1 ELSE 0 END)::INT AS price,
  max(CASE WHEN behavior = 'PROTECTION' THEN 1 ELSE 0 END)::INT AS rrr
FROM ev WHERE name = 'SalesChecklistBehaviorMentioned' GROUP BY call_id
