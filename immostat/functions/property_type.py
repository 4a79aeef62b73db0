"""Property codes shared by sale lines and valuation requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immostat.functions.predicates import FLAT, HOUSE

# Request property codes: flat, house, studio, other.
PROPERTY_TYPE_CODES = ("APT", "HSE", "STD", "OTH")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def property_type_code(
    type_col: str | Column = "type_local", rooms_col: str | Column = "nombre_pieces_principales"
) -> Column:
    """``HSE`` for a house, ``STD`` for a flat of at most one room, ``APT`` for
    other flats (unknown rooms included), ``OTH`` for any other label, NULL for
    no label. Labels compare exactly, so ``maison`` is ``OTH``."""
    kind, rooms = _col(type_col), _col(rooms_col)
    return (
        F.when(kind == HOUSE, "HSE")
        .when((kind == FLAT) & (rooms <= 1), "STD")
        .when(kind == FLAT, "APT")
        .when(kind.isNotNull(), "OTH")
    )


def residential_property_code(
    type_col: str | Column = "type_local", rooms_col: str | Column = "nombre_pieces_principales"
) -> Column:
    """:func:`property_type_code` for lines already known to be houses or flats.

    Never NULL, which lets the optimizer see that no NULL-key filter is
    needed when segments are joined.
    """
    kind, rooms = _col(type_col), _col(rooms_col)
    return F.when(kind == HOUSE, "HSE").when(rooms <= 1, "STD").otherwise("APT")
