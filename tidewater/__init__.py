"""tidewater: keyed analytics on sensor readings and host metrics, built on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` functions plus the jobs
that wire them to tables, files, topics and stores:

* ``tidewater.sources``    typed reads of tables, CSV lines, topic records, text
* ``tidewater.functions``  column expressions (Java-compatible split, hash, text)
* ``tidewater.operators``  routing, windows, running aggregates, alerts, joins
* ``tidewater.streaming``  Structured Streaming forms and stateful processors
* ``tidewater.sinks``      delivery to files, databases, key-value and search stores
* ``tidewater.plans``      ready-made jobs, one per named query, taking a data folder
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions and classes by value when Spark sends them
    to Python workers, so executors need no installed copy of the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
