SELECT feed, payload['Name'] AS event_name,
  coalesce(payload['Identities_ReservationSid'], payload['Identities_SessionId']) AS call_id,
  payload['ExtraData_behavior'] AS behavior, CAST(length(payload['ExtraData_evidence']) AS INTEGER) AS evidence_chars
FROM behavior_events
