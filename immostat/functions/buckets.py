"""Request features: surface, rooms, construction-period and energy buckets.

An edge belongs to the upper bucket. Codes compare exactly, case and spaces
included. Each function maps a ``Column`` to a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bucket labels, in the order of their ranges.
SURFACE_BUCKETS = ("0-30", "30-50", "50-70", "70-100", "100-150", "150+")
ROOMS_BUCKETS = ("1", "2", "3", "4", "5+")
BUILT_PERIODS = ("<1948", "1949-1974", "1975-2000", "2001+")
ENERGY_BUCKETS = ("A-B", "C-D", "E-G")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surface_bucket(area: str | Column) -> Column:
    """<30, <50, <70, <100, <150, else ``150+`` (NULL falls there too)."""
    a = _col(area)
    return (
        F.when(a < 30, "0-30")
        .when(a < 50, "30-50")
        .when(a < 70, "50-70")
        .when(a < 100, "70-100")
        .when(a < 150, "100-150")
        .otherwise("150+")
    )


def rooms_bucket(rooms: str | Column) -> Column:
    """≤1 ``1``, then ``2``, ``3``, ``4``, else ``5+`` (NULL falls there too)."""
    r = _col(rooms)
    return F.when(r <= 1, "1").when(r == 2, "2").when(r == 3, "3").when(r == 4, "4").otherwise("5+")


def built_period(year_built: str | Column, keep_null: bool = False) -> Column:
    """<1948, ≤1974, ≤2000, else ``2001+``; the year 1948 lands in ``1949-1974``.

    With ``keep_null`` an unknown year stays NULL instead of ``2001+``.
    """
    y = _col(year_built)
    expr = F.when(y < 1948, "<1948").when(y <= 1974, "1949-1974").when(y <= 2000, "1975-2000")
    if keep_null:
        return expr.when(y.isNotNull(), "2001+")
    return expr.otherwise("2001+")


def energy_bucket(label: str | Column, keep_null: bool = False) -> Column:
    """A, B ``A-B``; C, D ``C-D``; anything else ``E-G``.

    With ``keep_null`` a missing label stays NULL instead of ``E-G``.
    """
    e = _col(label)
    expr = F.when(e.isin("A", "B"), "A-B").when(e.isin("C", "D"), "C-D")
    if keep_null:
        return expr.when(e.isNotNull(), "E-G")
    return expr.otherwise("E-G")
