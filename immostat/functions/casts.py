"""Strict casts of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_cast(text: Column, dtype: str, name: str) -> Column:
    """``text`` cast to ``dtype``; text that does not parse fails the query.

    Explicit, so the job fails the same way whatever the session's ANSI
    setting, and the error names the column and the value.
    """
    value = text.try_cast(dtype)
    # plain digits only: a cast alone also takes forms such as 1d, NaN or Infinity
    if dtype in ("int", "bigint", "long"):
        value = F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), value)
    elif dtype in ("float", "double") or dtype.startswith("decimal"):
        value = F.when(text.rlike(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\s*$"), value)
    message = F.concat(F.lit(f"cannot read {name} as {dtype}: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value)
