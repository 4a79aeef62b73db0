"""Geohash cells as a pure Spark expression (no UDF).

The standard geohash: longitude and latitude are each cut into ``2**bits``
equal cells, the two cell indexes are interleaved bit by bit starting with
longitude, and every five bits become one character of the base-32 alphabet.
A value on a cell edge belongs to the upper cell; positions outside the valid
range fall into the first or last cell, as repeated bisection would put them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cell_index(x: Column, lo: float, span: float, bits: int) -> Column:
    """Index of the cell holding ``x`` among ``2**bits`` cells of [lo, lo + span].

    The first guess comes from one multiplication; it is then corrected
    against the cell's own edges, which are exact binary fractions, so the
    result equals that of exact bisection even where rounding would differ.
    """
    n = 1 << bits
    cell = span / n
    clamped = F.least(F.greatest(x, F.lit(lo)), F.lit(lo + span))
    guess = F.floor((clamped - F.lit(lo)) / F.lit(span) * F.lit(n))
    lower = F.lit(lo) + guess * F.lit(cell)
    fixed = F.when(lower > clamped, guess - 1).when(lower + F.lit(cell) <= clamped, guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(0)), F.lit(n - 1))


def _char_table(starts_with_lon: bool) -> str:
    """The 32 characters a cell pair maps to, indexed by ``a * 2**lat_bits + b``.

    A character holds five interleaved bits: three of longitude and two of
    latitude when it starts with longitude, else two and three. ``a`` and
    ``b`` are its longitude and latitude bits read as numbers.
    """
    lon_bits = 3 if starts_with_lon else 2
    lat_bits = 5 - lon_bits
    table = []
    for a in range(1 << lon_bits):
        for b in range(1 << lat_bits):
            value, ai, bi = 0, lon_bits - 1, lat_bits - 1
            for pos in range(5):
                if (pos % 2 == 0) == starts_with_lon:
                    bit, ai = (a >> ai) & 1, ai - 1
                else:
                    bit, bi = (b >> bi) & 1, bi - 1
                value = 2 * value + bit
            table.append(GEOHASH_ALPHABET[value])
    return "".join(table)


_TABLES = {True: _char_table(True), False: _char_table(False)}


def char_tables() -> dict[bool, str]:
    """The two 32-character lookup tables, keyed by whether a character starts with longitude."""
    return dict(_TABLES)


def geohash(lat: str | Column, lon: str | Column, precision: int = 5) -> Column:
    """Geohash of ``precision`` characters; NULL when either coordinate is NULL.

    Each character is one lookup into a 32-entry table keyed by its slice of
    the longitude and latitude cell indexes, which keeps the expression small
    enough for whole-stage code generation.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must lie between 1 and 12")
    lat_c, lon_c = _col(lat), _col(lon)
    total = 5 * precision
    lon_total, lat_total = (total + 1) // 2, total // 2
    lon_idx = _cell_index(lon_c, -180.0, 360.0, lon_total)
    lat_idx = _cell_index(lat_c, -90.0, 180.0, lat_total)
    chars = []
    lon_used = lat_used = 0
    for i in range(precision):
        starts_with_lon = i % 2 == 0
        lon_bits = 3 if starts_with_lon else 2
        lat_bits = 5 - lon_bits
        a = F.shiftright(lon_idx, lon_total - lon_used - lon_bits).bitwiseAND(F.lit((1 << lon_bits) - 1))
        b = F.shiftright(lat_idx, lat_total - lat_used - lat_bits).bitwiseAND(F.lit((1 << lat_bits) - 1))
        lon_used += lon_bits
        lat_used += lat_bits
        pos = (a * F.lit(1 << lat_bits) + b + F.lit(1)).cast("int")
        chars.append(F.substr(F.lit(_TABLES[starts_with_lon]), pos, F.lit(1)))
    return F.when(lat_c.isNotNull() & lon_c.isNotNull(), F.concat(*chars))


def zone_key(lat: str | Column, lon: str | Column, fallback: str | Column, precision: int = 5) -> Column:
    """Geohash cell when the position is known, else the fallback key (usually the commune)."""
    return F.coalesce(geohash(lat, lon, precision), _col(fallback))
