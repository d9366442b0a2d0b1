WITH ev AS (
  SELECT feed, ingest_date, payload['Time'] AS time_text,
         coalesce(payload['Identities_ReservationSid'], payload['Identities_SessionId']) AS call_id,
         payload['ExtraData_behavior'] AS behavior, payload['Name'] AS name,
         try_cast(payload['Time'] AS TIMESTAMPTZ) AS instant
  FROM behavior_events
)
SELECT feed, ingest_date, time_text, timezone('UTC', instant) AS utc, timezone('America/Chicago', instant) AS local,
  CAST(timezone('America/Chicago', instant) AS DATE) AS local_date FROM ev
