"""launchbay: shuttle-listing analytics on Spark.

Raw company, shuttle, review and screening tables are cleaned, joined into
a model input table, split exactly and repeatably, fitted with a
least-squares price model and summarised in reports. Every step is a
Spark DataFrame job, so the same code runs on a laptop and on a cluster.

Layout:

- ``functions``: column expressions (text cleaning, features, predictions).
- ``sources``: readers and writers (parquet tables, CSV exports, workbooks).
- ``operators``: reusable DataFrame operators (skew-safe join, seeded
  positions, least squares, metrics, confusion matrices, sketches).
- ``plans``: the domain jobs built from those operators.
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``queries``: one callable per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark sends them to
    Python workers, so pandas-backed operators run even where the package
    is not installed on the executors (it can still be shipped with
    ``--py-files``)."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
