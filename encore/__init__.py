"""encore: recommendations from implicit feedback, built on Spark.

The library turns play-count tables ``(user_id, count, track_id)`` into
recommendation lists and measures them.  Everything is a DataFrame
transformation: sampling and splitting, dictionary encoding of string ids,
implicit-feedback matrix factorisation (MLlib ALS), exact and approximate
top-k search, ranking metrics, hyper-parameter search, cold-start factor
regression, catalogue analysis and streaming ingestion.

Layout:

* ``encore.sources``   -- reading, validating and writing tables and bundles
* ``encore.functions`` -- column expressions (hashes, stand-in factors, text)
* ``encore.operators`` -- DataFrame -> DataFrame building blocks
* ``encore.plans``     -- end-to-end jobs over a folder of play-count tables
* ``encore.streaming`` -- Structured Streaming jobs over arriving play files
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's task code to Python workers inside the pickled closures.

    Executors then need only PySpark, NumPy and pandas, not an installed copy
    of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
