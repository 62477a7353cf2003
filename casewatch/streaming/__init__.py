"""Structured Streaming jobs that keep stored tables up to date.

Notifications can be duplicated or arrive years late, so these jobs use no watermarks and never
drop late data. Each function returns a ``DataStreamWriter``: start it with any trigger, or pass it
to ``run_available_now``.
"""
