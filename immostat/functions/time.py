"""Timestamp literals that mean the same instant whatever the session or Python time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with the wall-clock value of ``value`` (its zone, if any, dropped)."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_instant(value: dt.datetime) -> Column:
    """A ``timestamp`` literal for ``value``; a value without a zone is taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value.astimezone(dt.timezone.utc))


def as_utc_instant(col: Column, kind: str) -> Column:
    """A ``date`` (at midnight) or a ``timestamp_ntz`` wall clock read as UTC, as a ``timestamp``.

    Built from epoch arithmetic, so the result does not depend on the
    session time zone the way a plain cast would. ``timestamp`` values pass
    through.
    """
    if kind == "timestamp":
        return col
    days = F.unix_date(F.to_date(col)).cast("long")
    micros = days * F.lit(86_400_000_000)
    if kind == "timestamp_ntz":
        seconds = F.hour(col) * 3600 + F.minute(col) * 60
        micros = micros + seconds.cast("long") * F.lit(1_000_000) + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long")
    elif kind != "date":
        raise ValueError(f"cannot read a {kind} column as a UTC instant")
    return F.timestamp_micros(micros)
