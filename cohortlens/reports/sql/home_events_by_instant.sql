WITH ev AS (
  SELECT feed, ingest_date, payload['Time'] AS time_text,
         coalesce(payload['Identities_ReservationSid'], payload['Identities_SessionId']) AS call_id,
         payload['ExtraData_behavior'] AS behavior, payload['Name'] AS name,
         try_cast(payload['Time'] AS TIMESTAMPTZ) AS instant
  FROM behavior_events
)
SELECT feed, time_text, timezone('UTC', instant) AS event_utc, call_id
FROM ev WHERE feed IN ('home_1', 'home_2', 'home_3') AND ingest_date >= '2026-03-06'
  AND instant BETWEEN TIMESTAMPTZ '2026-03-06 00:00:00+00' AND TIMESTAMPTZ '2026-03-21 00:00:00+00'
