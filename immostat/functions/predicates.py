"""Column predicates and measures over raw sale lines.

All of them are plain Spark expressions, so they stay inside whole-stage code
generation and bare-column comparisons reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the two residential property types, compared exactly.
HOUSE = "Maison"
FLAT = "Appartement"
RESIDENTIAL_TYPES = (HOUSE, FLAT)

# Plausibility bounds of the market statistics, inclusive.
PRICE_MIN = 15_000
PRICE_MAX = 10_000_000
UNIT_PRICE_MIN = 330
UNIT_PRICE_MAX = 15_000

# Built-area bounds of the published method, by type, inclusive.
FLAT_AREA_MIN, FLAT_AREA_MAX = 10, 250
HOUSE_AREA_MIN, HOUSE_AREA_MAX = 10, 400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_year(date_col: str | Column, year: int) -> Column:
    """Half-open range from 1 January of ``year`` to 1 January of the next.

    Written as a range on the bare column, not ``year(d) = y``, so it is
    pushed to the scan and prunes row groups by their statistics.
    """
    d = _col(date_col)
    return (d >= F.lit(dt.date(year, 1, 1))) & (d < F.lit(dt.date(year + 1, 1, 1)))


def is_residential(type_col: str | Column = "type_local") -> Column:
    """``Maison`` or ``Appartement``, case and spaces counting."""
    return _col(type_col).isin(*RESIDENTIAL_TYPES)


def price_in_range(
    price_col: str | Column = "valeur_fonciere", lo: float = PRICE_MIN, hi: float = PRICE_MAX
) -> Column:
    return _col(price_col).between(lo, hi)


def unit_price(price_col: str | Column = "valeur_fonciere", area_col: str | Column = "surface_reelle_bati") -> Column:
    """Price per m² as a double; NULL when either side is NULL or the area is 0."""
    return F.try_divide(_col(price_col).cast("double"), _col(area_col).cast("double"))


def _exact(bound: float) -> Column:
    """A bound as a short decimal literal, so that products stay 18-digit compact decimals."""
    return F.lit(Decimal(str(bound)))


def unit_price_between(
    lo: float = UNIT_PRICE_MIN,
    hi: float = UNIT_PRICE_MAX,
    price_col: str | Column = "valeur_fonciere",
    area_col: str | Column = "surface_reelle_bati",
) -> Column:
    """``lo <= price / area <= hi``, decided without dividing.

    For a positive area this is ``lo * area <= price <= hi * area``, for a
    negative one the reverse; a zero or NULL area never qualifies. The
    products of the decimal columns with short decimal literals are exact
    and fit 64-bit decimals, where a decimal division would need arbitrary
    precision for every line.
    """
    price, area = _col(price_col), _col(area_col)
    low, high = _exact(lo), _exact(hi)
    positive = (area > 0) & (price >= low * area) & (price <= high * area)
    negative = (area < 0) & (price >= high * area) & (price <= low * area)
    return positive | negative


def unit_price_in_range(lo: float = UNIT_PRICE_MIN, hi: float = UNIT_PRICE_MAX) -> Column:
    """Price per m² within bounds; a NULL ratio is not in range."""
    return unit_price_between(lo, hi)


def unit_price_outlier(lo: float = UNIT_PRICE_MIN, hi: float = UNIT_PRICE_MAX) -> Column:
    """Price per m² defined and outside bounds; a NULL ratio is never an outlier."""
    price, area = F.col("valeur_fonciere"), F.col("surface_reelle_bati")
    defined = price.isNotNull() & area.isNotNull() & (area != 0)
    return defined & ~unit_price_between(lo, hi)


def eligible_line(year: int | None = 2024) -> Column:
    """The lines that enter the market statistics of ``year`` (all years when None)."""
    cond = is_residential() & price_in_range() & unit_price_in_range()
    if year is not None:
        cond = in_year("date_mutation", year) & cond
    return cond


def area_fits_type(area_col: str | Column = "surface_reelle_bati", type_col: str | Column = "type_local") -> Column:
    """Built area plausible for its type, by the published method."""
    area, kind = _col(area_col), _col(type_col)
    return ((kind == FLAT) & area.between(FLAT_AREA_MIN, FLAT_AREA_MAX)) | (
        (kind == HOUSE) & area.between(HOUSE_AREA_MIN, HOUSE_AREA_MAX)
    )
