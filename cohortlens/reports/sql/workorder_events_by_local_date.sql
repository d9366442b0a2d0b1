WITH ev AS (
  SELECT feed, ingest_date, payload['Time'] AS time_text,
         coalesce(payload['Identities_ReservationSid'], payload['Identities_SessionId']) AS call_id,
         payload['ExtraData_behavior'] AS behavior, payload['Name'] AS name,
         try_cast(payload['Time'] AS TIMESTAMPTZ) AS instant
  FROM behavior_events
)
SELECT ingest_date, time_text, CAST(timezone('America/Chicago', instant) AS DATE) AS local_date, call_id, behavior
FROM ev WHERE feed = 'workorder' AND ingest_date >= '2026-03-06'
  AND CAST(timezone('America/Chicago', instant) AS DATE) BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
