"""Fixed schemas of every table the library reads or writes.

Schemas are declared, never inferred: sale files bind their columns by the
documented order, and the published indicator file is loaded as text first.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_DBL = T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw sale lines, 40 columns in the documented order of the open sales register.
SALES_FIELDS: list[tuple[str, T.DataType]] = [
    ("id_mutation", _STR),
    ("date_mutation", T.DateType()),
    ("numero_disposition", _STR),
    ("nature_mutation", _STR),
    ("valeur_fonciere", T.DecimalType(14, 2)),
    ("adresse_numero", _STR),
    ("adresse_suffixe", _STR),
    ("adresse_code_voie", _STR),
    ("adresse_nom_voie", _STR),
    ("code_postal", _STR),
    ("code_commune", _STR),
    ("nom_commune", _STR),
    ("ancien_code_commune", _STR),
    ("ancien_nom_commune", _STR),
    ("code_departement", _STR),
    ("id_parcelle", _STR),
    ("ancien_id_parcelle", _STR),
    ("numero_volume", _STR),
    ("lot_1_numero", _STR),
    ("lot_1_surface_carrez", T.DecimalType(10, 2)),
    ("lot_2_numero", _STR),
    ("lot_2_surface_carrez", T.DecimalType(10, 2)),
    ("lot_3_numero", _STR),
    ("lot_3_surface_carrez", T.DecimalType(10, 2)),
    ("lot_4_numero", _STR),
    ("lot_4_surface_carrez", T.DecimalType(10, 2)),
    ("lot_5_numero", _STR),
    ("lot_5_surface_carrez", T.DecimalType(10, 2)),
    ("nombre_lots", _INT),
    ("code_type_local", _STR),
    ("type_local", _STR),
    ("surface_reelle_bati", T.DecimalType(10, 2)),
    ("nombre_pieces_principales", _INT),
    ("code_nature_culture", _STR),
    ("nature_culture", _STR),
    ("code_nature_culture_speciale", _STR),
    ("nature_culture_speciale", _STR),
    ("surface_terrain", T.DecimalType(12, 2)),
    ("longitude", _DBL),
    ("latitude", _DBL),
]
SALES_SCHEMA = _struct(SALES_FIELDS)
SALES_COLUMNS = [name for name, _ in SALES_FIELDS]
# The stored sales table adds the year of sale, its partition column.
STORED_SALES_SCHEMA = _struct([*SALES_FIELDS, ("annee", T.IntegerType())])

# The published yearly indicator file, every column kept as loaded text.
STAGING_COLUMNS = [
    "INSEE_COM",
    "annee",
    "nb_mutations",
    "NbMaisons",
    "NbApparts",
    "PropMaison",
    "PropAppart",
    "PrixMoyen",
    "Prixm2Moyen",
    "SurfaceMoy",
]
STAGING_SCHEMA = _struct([(name, _STR) for name in STAGING_COLUMNS])
# Successive deliveries of that file, each line with its number in load order.
RELEASES_SCHEMA = _struct([("line_id", _LONG), ("released_on", T.DateType()), *[(name, _STR) for name in STAGING_COLUMNS]])

# Valuation requests as submitted.
SUBMITTED_REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("request_id", _LONG),
    ("created_at", T.TimestampNTZType()),
    ("postal_code", _STR),
    ("insee_commune", _STR),
    ("lat", _DBL),
    ("lon", _DBL),
    ("property_type_code", _STR),
    ("surface_habitable", _DBL),
    ("rooms", _INT),
    ("bedrooms", _INT),
    ("bathrooms", _INT),
    ("toilets", _INT),
    ("floor_level", _INT),
    ("has_elevator", T.BooleanType()),
    ("parking_spaces", _INT),
    ("balcony_area", _DBL),
    ("terrace_area", _DBL),
    ("garden_area", _DBL),
    ("year_built", _INT),
    ("energy_label_code", _STR),
    ("ges_label_code", _STR),
    ("condition_score", _INT),
    ("listing_price_eur", _DBL),
    ("extras_json", _STR),
]
SUBMITTED_REQUEST_SCHEMA = _struct(SUBMITTED_REQUEST_FIELDS)
SUBMITTED_REQUEST_COLUMNS = [name for name, _ in SUBMITTED_REQUEST_FIELDS]

# The stored request table: submitted columns, the zone key and four buckets.
_SUBMITTED_TYPES = dict(SUBMITTED_REQUEST_FIELDS)
STORED_REQUEST_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _LONG),
    *[(c, _SUBMITTED_TYPES[c]) for c in ("created_at", "postal_code", "insee_commune", "lat", "lon")],
    ("zone_key", _STR),
    *[
        (c, _SUBMITTED_TYPES[c])
        for c in (
            "property_type_code", "surface_habitable", "rooms", "bedrooms", "bathrooms", "toilets",
            "floor_level", "has_elevator", "parking_spaces", "balcony_area", "terrace_area",
            "garden_area", "year_built", "energy_label_code", "ges_label_code", "condition_score",
            "listing_price_eur",
        )
    ],
    ("surface_bucket", _STR),
    ("rooms_bucket", _STR),
    ("built_period", _STR),
    ("energy_bucket", _STR),
    ("extras_json", _STR),
]
STORED_REQUEST_SCHEMA = _struct(STORED_REQUEST_FIELDS)
STORED_REQUEST_COLUMNS = [name for name, _ in STORED_REQUEST_FIELDS]

# Data-quality check log.
CHECK_LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _LONG),
    ("check_name", _STR),
    ("status", _STR),
    ("observed", _DBL),
    ("threshold", _DBL),
    ("details", _STR),
    ("ts", T.TimestampType()),
]
CHECK_LOG_SCHEMA = _struct(CHECK_LOG_FIELDS)
CHECK_LOG_COLUMNS = [name for name, _ in CHECK_LOG_FIELDS]

# Market indicators of one year per municipality, and per municipality and year.
MARKET_MEASURES = [
    "nb_mutations",
    "nb_maisons",
    "nb_apparts",
    "prop_maison",
    "prop_appart",
    "prix_moyen_eur",
    "prix_m2_moyen",
    "surface_moy_m2",
]
MARKET_COLUMNS = ["insee_commune", *MARKET_MEASURES]
MARKET_YEARLY_COLUMNS = ["insee_commune", "annee", *MARKET_MEASURES]

# Freshness report.
REFRESH_STATUS_FIELDS: list[tuple[str, T.DataType]] = [
    ("table_name", _STR),
    ("row_count", _LONG),
    ("newest_ts", T.TimestampType()),
    ("last_refreshed", T.TimestampType()),
    ("status", _STR),
]
REFRESH_STATUS_SCHEMA = _struct(REFRESH_STATUS_FIELDS)
