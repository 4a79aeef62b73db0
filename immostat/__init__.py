"""Property-market analytics on Spark.

Loads raw property sales and published yearly indicators, computes market
statistics per municipality, year and segment, values requests against them,
and runs logged data-quality checks, all as DataFrame operators.
"""

__version__ = "0.1.0"
