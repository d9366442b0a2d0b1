"""Event payload access: map lookups that never fail on a missing key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys of checklist events.
NAME_KEY = "Name"
RESERVATION_KEY = "Identities_ReservationSid"
SESSION_KEY = "Identities_SessionId"
TIME_KEY = "Time"
BEHAVIOR_KEY = "ExtraData_behavior"
EVIDENCE_KEY = "ExtraData_evidence"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_value(payload, key: str) -> Column:
    """Value of ``key`` in a string map; null when the key is absent."""
    return F.try_element_at(_col(payload), F.lit(key))


def call_id(payload) -> Column:
    """Reservation id of an event, falling back to its session id."""
    return F.coalesce(map_value(payload, RESERVATION_KEY), map_value(payload, SESSION_KEY))
