"""Continuous maintenance of per-call checklist flags from event feeds."""
