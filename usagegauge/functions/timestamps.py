"""Event timestamp text -> UTC instant.

The strict form is ``yyyy-MM-ddTHH:mm:ss.fZ`` with one to six fraction
digits.  Other ISO-8601 date-times with seconds, with or without a fraction,
ending in ``Z`` or a ``+hh:mm`` / ``-hh:mm`` offset, are converted to UTC.
Anything else is NULL.  The text always carries its zone, so the host's and
the session's time zone never apply.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}Z\z"
ISO_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
               r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text) -> Column:
    """Timestamp of ISO-8601 text with a zone, NULL for anything else."""
    t = _col(text)
    return F.when(t.rlike(ISO_PATTERN), t.try_cast("timestamp"))


def is_strict_timestamp(text) -> Column:
    """True when the text is exactly the strict UTC form and a real instant."""
    t = _col(text)
    return t.rlike(STRICT_PATTERN) & t.try_cast("timestamp").isNotNull()
