"""A sale-price model learned from past sales, and a forecast of published prices.

Both rest on the same picture: the logarithm of a price per m² is a level of
the municipality plus an effect of the year plus noise. Levels pool all years,
so a municipality with two sales a year still gets a steady one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.operators.market import published_method_lines

FEATURES = ["is_house", "log_area", "room_count"]
COUNTRY = "*"


def department_of(commune: Column) -> Column:
    """The department part of a municipality code: three characters overseas, else two."""
    return F.when(commune.startswith("97"), F.substring(commune, 1, 3)).otherwise(F.substring(commune, 1, 2))


def home_features(commune: Column, is_house: Column, area: Column, rooms: Column) -> list[Column]:
    """The columns a prediction needs; unknown rooms count as none."""
    return [
        F.coalesce(commune, F.lit("")).alias("commune"),
        is_house.cast("double").alias("is_house"),
        area.cast("double").alias("area"),
        F.log(area.cast("double")).alias("log_area"),
        F.coalesce(rooms, F.lit(0)).cast("double").alias("room_count"),
    ]


def sold_homes(lines: DataFrame) -> DataFrame:
    """Published-method sale lines with the model's features."""
    kept = ["id_mutation", "date_mutation", "valeur_fonciere"]
    features = home_features(
        F.col("code_commune"), F.col("type_local") == "Maison", F.col("surface_reelle_bati"), F.col("nombre_pieces_principales")
    )
    return lines.select(*kept, *features)


def _levels(homes: DataFrame, prior_sales: float) -> DataFrame:
    """(zone, level): the log price per m² of every municipality, department and the country, as of the last year.

    Sales are summed once per municipality and year; the rest works on these
    sums. A municipality counts as if it had ``prior_sales`` more sales at the
    level of its department, and a department likewise for the country.
    """
    sums = homes.groupBy("commune", F.year("date_mutation").alias("annee")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("log_price").alias("total")
    )
    sums = sums.withColumn("department", department_of(F.col("commune")))
    means = sums.groupBy("commune").agg((F.sum("total") / F.sum("n")).alias("mean"))
    effects = (
        sums.join(means, "commune")
        .groupBy("annee")
        .agg((F.sum(F.col("total") - F.col("n") * F.col("mean")) / F.sum("n")).alias("effect"))
    )
    last = effects.agg(F.max_by("effect", "annee")).scalar()
    # bring every sale to the price level of the last year
    today = sums.join(effects, "annee").withColumn("total", F.col("total") + F.col("n") * (last - F.col("effect")))
    n, total = F.sum("n").alias("n"), F.sum("total").alias("total")
    communes = today.groupBy("department", "commune").agg(n, total)
    departments = communes.groupBy("department").agg(n, total)
    country = departments.agg((F.sum("total") / F.sum("n")).alias("level"))

    def pooled(parent: Column) -> Column:
        return (F.col("total") + prior_sales * parent) / (F.col("n") + prior_sales)

    departments = departments.select("department", pooled(country.scalar()).alias("level"))
    leaves = communes.join(departments.withColumnRenamed("level", "parent"), "department")
    return (
        leaves.select(F.col("commune").alias("zone"), pooled(F.col("parent")).alias("level"))
        .unionByName(departments.select(F.concat(F.lit(COUNTRY), "department").alias("zone"), "level"))
        .unionByName(country.select(F.lit(COUNTRY).alias("zone"), "level"))
    )


def _with_level(homes: DataFrame, levels: DataFrame) -> DataFrame:
    """Adds the level of the home's municipality, else of its department, else of the country."""
    own = levels.select(F.col("zone").alias("commune"), F.col("level").alias("_own"))
    department = levels.select(F.col("zone").alias("_zone"), F.col("level").alias("_department"))
    country = levels.where(F.col("zone") == COUNTRY).select("level").scalar()
    return (
        homes.withColumn("_zone", F.concat(F.lit(COUNTRY), department_of(F.col("commune"))))
        .join(own, "commune", "left")
        .join(department, "_zone", "left")
        .withColumn("level", F.coalesce("_own", "_department", country))
        .drop("_zone", "_own", "_department")
    )


@dataclass(frozen=True)
class PriceModel:
    """Zone levels and a regression on type, area and rooms for what they leave open."""

    levels: DataFrame
    regression: LinearRegressionModel

    def predict(self, homes: DataFrame) -> DataFrame:
        """Adds ``predicted_price`` in euros to rows with :func:`home_features`; the area must be above 0."""
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_with_level(homes, self.levels))
        found = self.regression.transform(vectors)
        return found.withColumn("predicted_price", F.exp(F.col("level") + F.col("prediction")) * F.col("area"))


def learn_prices(sales: DataFrame, before: int, path: str, prior_sales: float = 0.5) -> PriceModel:
    """Learn from the single-property sales dated before 1 January of ``before`` and store the model.

    Later lines are left out first, so they can't even decide which earlier
    sales count as single. ``path`` must be a new folder. Returns the model as loaded from it.
    """
    spark = sales.sparkSession
    past = sales.where(F.col("date_mutation") < F.lit(dt.date(before, 1, 1)))
    homes = sold_homes(published_method_lines(past)).withColumn(
        "log_price", F.log(F.col("valeur_fonciere").cast("double") / F.col("area"))
    )
    _levels(homes, prior_sales).write.parquet(f"{path}/levels")
    levels = spark.read.parquet(f"{path}/levels")
    if levels.isEmpty():
        raise ValueError(f"no sales before {before} to learn from")
    # by municipality and year too, or the regression would mistake an old price for a trait of the home
    near = _with_level(homes, levels).withColumn("_gap", F.col("log_price") - F.col("level"))
    drift = near.groupBy(F.year("date_mutation").alias("_year")).agg(F.avg("_gap").alias("_drift"))
    rest = near.withColumn("_year", F.year("date_mutation")).join(drift, "_year").withColumn("rest", F.col("_gap") - F.col("_drift"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rest)
    LinearRegression(labelCol="rest", regParam=1e-3).fit(vectors).save(f"{path}/regression")
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> PriceModel:
    return PriceModel(spark.read.parquet(f"{path}/levels"), LinearRegressionModel.load(f"{path}/regression"))


def forecast_prices(yearly: DataFrame, targets: tuple[int, ...] = (2024, 2025), damping: float = 0.5) -> DataFrame:
    """Forecast each municipality's published price per m² for the ``targets`` years.

    Only years before a target count for it, so a target that is already
    published serves as a test. The forecast is the municipality's level over
    its priced years times the effect of the newest year, moved on by
    ``damping`` times that year's change for every year ahead. One row per
    target and municipality with an earlier price.
    """
    priced = yearly.where((F.col("prix_m2_moyen") > 0) & ~F.isnan("prix_m2_moyen")).select(
        "insee_commune", F.col("annee").alias("year"), "prix_m2_moyen", F.log("prix_m2_moyen").alias("log_price")
    )
    past = priced.withColumn("annee", F.explode(F.array(*[F.lit(t) for t in targets]))).where(F.col("year") < F.col("annee"))

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / F.size(values)

    # a municipality's priced years, a handful, in one row
    courses = past.groupBy("annee", "insee_commune").agg(
        F.sort_array(F.collect_list(F.struct("year", "log_price", "prix_m2_moyen"))).alias("course")
    )
    apart = courses.select("annee", mean(F.col("course.log_price")).alias("mean"), F.inline("course"))
    effects = apart.groupBy("annee", "year").agg(F.avg(F.col("log_price") - F.col("mean")).alias("effect"))
    by_target = effects.groupBy("annee").agg(F.sort_array(F.collect_list(F.struct("year", "effect")), asc=False).alias("effects"))

    newest, previous = F.col("effects")[0], F.try_element_at("effects", F.lit(2))
    change = F.coalesce((newest["effect"] - previous["effect"]) / (newest["year"] - previous["year"]), F.lit(0.0))
    ahead = newest["effect"] + damping * change * (F.col("annee") - newest["year"])
    effect_of = F.map_from_entries("effects")
    level = mean(F.transform("course", lambda y: y["log_price"] - F.element_at(effect_of, y["year"])))
    last = F.element_at("course", -1)
    return courses.join(by_target, "annee").select(
        "insee_commune",
        "annee",
        last["year"].alias("last_annee"),
        last["prix_m2_moyen"].alias("last_prix_m2"),
        F.exp(level + ahead).alias("forecast_prix_m2"),
    )
