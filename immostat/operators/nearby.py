"""Valuation from the sales around a home, whatever municipality they lie in.

Sales and requests meet in square tiles as wide as the search radius or wider;
a sale goes to every tile that its radius reaches, so each request finds all its
neighbours in its own tile. Tiles with many requests are cut into shares. The
requests of a share are compared with the tile's sales as arrays, which gives
one row per request, so pairs of them are never rows of a table.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions.predicates import in_year, unit_price
from immostat.functions.property_type import residential_property_code
from immostat.operators.market import published_method_lines

# the comparison travels to the executors whole, so they need no copy of this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EARTH_KM = 6371.0
REQUESTS_PER_SHARE = 5_000
PAIRS_AT_ONCE = 2_000_000
TILE = ["band", "tile", "code"]
FOUND = "id bigint, nearby_sales bigint, median_prix_m2 double, estimated_price double"


def valid_position(lat: Column, lon: Column) -> Column:
    """Both coordinates known and on the globe; NaN counts as unknown."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _band(lat: Column, height: float) -> Column:
    """Number of the band of latitude, ``height`` degrees high, from the south pole."""
    return F.floor((lat + 90) / height).cast("int")


def _tiles_in(band: Column, height: float) -> Column:
    """How many tiles a band has: as wide as it is high where it is narrowest, and one around a pole.

    Where fewer than 20 would fit, a circle reaches further east and west than its radius suggests.
    """
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    fitting = F.floor(360 * F.cos(F.radians(F.least(edge, F.lit(90.0)))) / height)
    return F.when(fitting < 20, 1).otherwise(fitting).cast("int")


def _tile(lon: Column, tiles: Column) -> Column:
    return F.pmod(F.floor((lon + 180) * tiles / 360), tiles).cast("int")


def _reached_tiles(lat: Column, lon: Column, height: float) -> Column:
    """(band, tile) of every tile with a point within ``height`` degrees: up to three in each of three bands."""
    bands = F.transform(F.array(*[F.lit(k) for k in (-1, 0, 1)]), lambda k: _band(lat, height) + k)

    def across(band: Column) -> Column:
        tiles = _tiles_in(band, height)
        home = _tile(lon, tiles)
        around = F.array_distinct(F.array(*[F.pmod(home + k, tiles) for k in (-1, 0, 1)]))
        return F.transform(around, lambda tile: F.struct(band.alias("band"), tile.alias("tile")))

    return F.flatten(F.transform(bands, across))


def _middle_prices(near: np.ndarray, prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and median of the near ``prices``, which are in order, for each row of ``near``."""
    upto = np.cumsum(near, axis=1, dtype=np.int32)
    n = upto[:, -1].astype(np.int64)
    low, high = ((upto >= rank[:, None]).argmax(axis=1) for rank in ((n + 1) // 2, (n + 2) // 2))
    return n, np.where(n > 0, (prices[low] + prices[high]) / 2, np.nan)


def _compare(radius_km: float):
    def points(table: pa.Table) -> np.ndarray:
        """Unit vectors to the positions; the straight line between two of them tells their distance."""
        lat, lon = (np.radians(table[c].to_numpy()) for c in ("lat", "lon"))
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])

    limit = (2 * math.sin(radius_km / EARTH_KM / 2)) ** 2

    def compare(requests: pa.Table, sales: pa.Table) -> pa.Table:
        requests, sales = requests.sort_by("place"), sales.sort_by([("place", "ascending"), ("prix_m2", "ascending")])
        prices, there, here = sales["prix_m2"].to_numpy(), points(sales), points(requests)
        n, median = np.zeros(len(requests), np.int64), np.full(len(requests), np.nan)
        places, begins = np.unique(requests["place"].to_numpy(), return_index=True)
        first, last = (np.searchsorted(sales["place"].to_numpy(), places, side) for side in ("left", "right"))
        for begin, end, low, high in zip(begins, [*begins[1:], len(requests)], first, last, strict=True):
            if low == high:
                continue
            step = max(1, PAIRS_AT_ONCE // (high - low))
            for k in range(begin, end, step):
                part = slice(k, min(k + step, end))
                apart = sum((a[part, None] - b[None, low:high]) ** 2 for a, b in zip(here, there, strict=True))
                n[part], median[part] = _middle_prices(apart <= limit, prices[low:high])
        estimate = requests["surface"].to_numpy() * median
        known = [pa.array(v, mask=n == 0) for v in (median, estimate)]
        return pa.table([requests["id"], pa.array(n), *known], names=["id", "nearby_sales", "median_prix_m2", "estimated_price"])

    return compare


def nearby_sales_estimate(requests: DataFrame, sales: DataFrame, year: int = 2024, radius_km: float = 2.0) -> DataFrame:
    """Each request valued at the median price per m² of the sales of ``year`` within ``radius_km``.

    Sales are single-property ones that pass the published method's filters,
    of the request's property code, in any municipality; distances are
    great-circle ones and the limit counts. A request without such sales, or
    without a valid position, has 0 of them and no price. ``requests`` holds each id once.
    """
    # a little more than the radius, so that no neighbour is two tiles away
    height = math.degrees(radius_km / EARTH_KM) * 1.01
    lat, lon = F.col("lat"), F.col("lon")
    placed = requests.select(
        F.col("request_id").alias("id"),
        F.col("property_type_code").alias("code"),
        F.col("surface_habitable").alias("surface"),
        "lat",
        "lon",
        valid_position(lat, lon).alias("placed"),
    )
    band = _band(lat, height)
    asked = placed.where("placed").select("*", band.alias("band"), _tile(lon, _tiles_in(band, height)).alias("tile"))
    shares = asked.groupBy(*TILE).agg(F.ceil(F.count(F.lit(1)) / REQUESTS_PER_SHARE).cast("int").alias("shares"))
    asked = asked.join(shares, TILE).withColumn("share", F.pmod(F.xxhash64("id"), "shares").cast("int"))

    lines = published_method_lines(sales, also=("latitude", "longitude")).where(
        in_year("date_mutation", year) & valid_position(F.col("latitude"), F.col("longitude"))
    )
    sold = lines.select(
        residential_property_code().alias("code"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        unit_price().alias("prix_m2"),
        F.explode(_reached_tiles(F.col("latitude"), F.col("longitude"), height)).alias("t"),
    ).select("code", "lat", "lon", "prix_m2", "t.*")
    sold = sold.join(shares, TILE).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))

    # a task takes many shares at once, since most tiles hold a few requests only
    place = F.xxhash64(*TILE, "share").alias("place")
    tasks = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task = F.pmod("place", F.lit(tasks)).alias("task")
    near = asked.select("id", "surface", "lat", "lon", place).groupBy(task)
    found = near.cogroup(sold.select("lat", "lon", "prix_m2", place).groupBy(task)).applyInArrow(_compare(radius_km), FOUND)
    nothing = F.lit(None).cast("double")
    unplaced = placed.where("not placed").select(
        "id", F.lit(0).cast("long").alias("nearby_sales"), nothing.alias("median_prix_m2"), nothing.alias("estimated_price")
    )
    return found.unionByName(unplaced)
