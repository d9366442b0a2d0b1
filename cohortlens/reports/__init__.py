"""Ready-made reports over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``<base>/<table>.parquet``) and returns a lazy ``DataFrame``.  The settings
they use -- the weekly window, metric names, clients, limits and labels --
are those of the weekly coaching configuration in ``weekly``.
"""
