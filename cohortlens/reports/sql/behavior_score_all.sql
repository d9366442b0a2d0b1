WITH ev AS (
  SELECT feed, ingest_date, payload['Time'] AS time_text,
         coalesce(payload['Identities_ReservationSid'], payload['Identities_SessionId']) AS call_id,
         payload['ExtraData_behavior'] AS behavior, payload['Name'] AS name,
         try_cast(payload['Time'] AS TIMESTAMPTZ) AS instant
  FROM behavior_events
)
SELECT call_id AS reservation_id, count(DISTINCT feed) AS feeds,
  max(CASE WHEN behavior = 'ENROLLMENT_CELEBRATION' THEN 1 ELSE 0 END)::INT AS celebrate_enrollment,
  max(CASE WHEN behavior = 'xdfd' THEN 1 ELSE 0 END)::INT AS resolve_customers_concern,
  (max(CASE WHEN behavior = 'ASK_SALE' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'NON_PARTNER_DEVICES' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'ENGAGEMENT_QUESTION' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'FUTURE_DEVICES' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'ASK_SEND_LINK' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'COVERAGE' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'PROTECTION' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'BILLING' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'DISCOVERY_QUESTION' THEN 1 ELSE 0 END) + max(CASE WHEN behavior = 'TRANSITION' THEN 1 ELSE 0 END))::INT AS behaviours
FROM ev WHERE name = 'SalesChecklistBehaviorMentioned' GROUP BY call_id
