WITH ev AS (
  SELECT feed, ingest_date, payload['Time'] AS time_text,
         coalesce(payload['Identities_ReservationSid'], payload['Identities_SessionId']) AS call_id,
         payload['ExtraData_behavior'] AS behavior, payload['Name'] AS name,
         try_cast(payload['Time'] AS TIMESTAMPTZ) AS instant
  FROM behavior_events
),
kept AS (
  SELECT * FROM ev
  WHERE name = 'SalesChecklistBehaviorMentioned' AND ingest_date >= '2026-03-06'
    AND CASE WHEN feed = 'workorder'
             THEN CAST(timezone('America/Chicago', instant) AS DATE) BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
             ELSE instant BETWEEN TIMESTAMPTZ '2026-03-06 00:00:00+00' AND TIMESTAMPTZ '2026-03-21 00:00:00+00' END
),
bflags AS (
  SELECT call_id AS reservation_id, 1 AS model_match,
         max(CASE WHEN behavior = 'ASK_SALE' THEN 1 ELSE 0 END)::INT AS ask_for_the_sale,
         max(CASE WHEN behavior = 'NON_PARTNER_DEVICES' THEN 1 ELSE 0 END)::INT AS non_partner_coverage,
         max(CASE WHEN behavior = 'ENGAGEMENT_QUESTION' THEN 1 ELSE 0 END)::INT AS engagement_questions,
         max(CASE WHEN behavior = 'FUTURE_DEVICES' THEN 1 ELSE 0 END)::INT AS future_purchase_details,
         max(CASE WHEN behavior = 'ENROLLMENT_CELEBRATION' THEN 1 ELSE 0 END)::INT AS celebrate_enrollment,
         max(CASE WHEN behavior = 'ASK_SEND_LINK' THEN 1 ELSE 0 END)::INT AS ask_to_send_enrollment_link,
         max(CASE WHEN behavior = 'COVERAGE' THEN 1 ELSE 0 END)::INT AS examples_of_coverage,
         max(CASE WHEN behavior = 'xdfd' THEN 1 ELSE 0 END)::INT AS resolve_customers_concern,
         max(CASE WHEN behavior = 'PROTECTION' THEN 1 ELSE 0 END)::INT AS rrr,
         max(CASE WHEN behavior = 'BILLING' THEN 1 ELSE 0 END)::INT AS price,
         max(CASE WHEN behavior = 'DISCOVERY_QUESTION' THEN 1 ELSE 0 END)::INT AS discovery_questions,
         max(CASE WHEN behavior = 'TRANSITION' THEN 1 ELSE 0 END)::INT AS transition_statement
  FROM kept GROUP BY call_id
)
SELECT * FROM bflags
