"""Small hand-built tables for the tests: boundary cases and dirty rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from immostat.schemas import SALES_FIELDS, SALES_SCHEMA

# id_mutation, date, code_commune, type_local, price, built area
GOLDEN_SALES = [
    ("m1", "2024-01-01", "01001", "Maison", 200000, 100),
    ("m2", "2024-12-31", "01001", "Appartement", 150000, 50),
    ("m3", "2024-06-01", "01001", "Appartement", 300000, 20),
    ("m4", "2025-01-01", "01001", "Maison", 200000, 100),
    ("m5", "2023-12-31", "01001", "Maison", 180000, 100),
    ("m6", "2024-03-01", "2A004", "Maison", 33000, 100),
    ("m7", "2024-03-02", "2A004", "Appartement", 15000, 10),
    ("m8", "2024-03-03", "2A004", "Appartement", 14999, 10),
    ("m9", "2024-03-04", "2A004", "Maison", 100000, 0),
    ("m10", "2024-03-05", "2A004", "Maison", 100000, None),
    ("m11", "2024-03-06", "2A004", "Dépendance", 20000, 100),
    ("m12", "2024-04-01", "75111", "Appartement", 600000, 60),
    ("m12", "2024-04-01", "75111", "Appartement", 600000, 50),
    ("m13", "2024-04-02", "75111", "Appartement", 400000, 20),
    ("m14", "2024-05-01", "33063", "Maison", 10000000, 800),
    ("m15", "2024-05-02", "33063", "Maison", None, 90),
    ("m16", "2024-05-03", "33063", "Dépendance", 40000, 20),
]


def sale_line(id_mutation, date, commune, kind, price, area, rooms=3, lat=None, lon=None, **extra):
    """One 40-column sale line; unset columns are NULL, with the table's non-NULL ones filled."""
    values = {name: None for name, _ in SALES_FIELDS}
    values.update(
        id_mutation=id_mutation,
        date_mutation=dt.date.fromisoformat(date),
        numero_disposition="000001",
        nature_mutation="Vente",
        valeur_fonciere=None if price is None else Decimal(price).quantize(Decimal("0.01")),
        code_commune=commune,
        nom_commune="Commune",
        code_departement=(commune or "00")[:2],
        nombre_lots=0,
        type_local=kind,
        surface_reelle_bati=None if area is None else Decimal(area).quantize(Decimal("0.01")),
        nombre_pieces_principales=rooms,
        latitude=lat,
        longitude=lon,
    )
    values.update(extra)
    return tuple(values[name] for name, _ in SALES_FIELDS)


def sales_frame(spark, lines):
    return spark.createDataFrame([sale_line(*line) if isinstance(line, tuple) else sale_line(**line) for line in lines], SALES_SCHEMA)


def golden_sales(spark):
    return sales_frame(spark, GOLDEN_SALES)
