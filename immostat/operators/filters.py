"""Row filters over sale lines, as DataFrame operators.

Each keeps the bare-column form of its predicate, so the optimizer pushes it
into the Parquet scan; ``filter_year`` also prunes the ``annee`` partitions of
a stored sales table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.functions.predicates import in_year


def filter_year(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Lines dated from 1 January of ``year`` up to, not including, the next 1 January."""
    cond = in_year("date_mutation", year)
    if "annee" in sales.columns:
        cond = (F.col("annee") == year) & cond
    return sales.where(cond)
