"""Column-level building blocks: predicates, buckets, geohash and codes."""

from immostat.functions.buckets import (
    BUILT_PERIODS,
    ENERGY_BUCKETS,
    ROOMS_BUCKETS,
    SURFACE_BUCKETS,
    built_period,
    energy_bucket,
    rooms_bucket,
    surface_bucket,
)
from immostat.functions.casts import strict_cast
from immostat.functions.geohash import GEOHASH_ALPHABET, geohash, zone_key
from immostat.functions.predicates import (
    area_fits_type,
    eligible_line,
    in_year,
    is_residential,
    price_in_range,
    unit_price,
    unit_price_in_range,
    unit_price_outlier,
)
from immostat.functions.property_type import PROPERTY_TYPE_CODES, property_type_code

__all__ = [
    "BUILT_PERIODS",
    "ENERGY_BUCKETS",
    "GEOHASH_ALPHABET",
    "PROPERTY_TYPE_CODES",
    "ROOMS_BUCKETS",
    "SURFACE_BUCKETS",
    "area_fits_type",
    "built_period",
    "eligible_line",
    "energy_bucket",
    "geohash",
    "in_year",
    "is_residential",
    "price_in_range",
    "property_type_code",
    "rooms_bucket",
    "strict_cast",
    "surface_bucket",
    "unit_price",
    "unit_price_in_range",
    "unit_price_outlier",
    "zone_key",
]
