"""shoplens: e-commerce receipt analytics as plain PySpark DataFrame functions.

The library turns raw purchase, buyer, store, product and category tables into
a wide purchase ledger, reconciles product names, rolls orders up by month,
runs data-quality checks, and searches product captions in batch.

Layout:
    sources/    declared input schemas, lookup tables, table publishing
    functions/  Column -> Column helpers (text, numbers, time, vectors, prompts)
    operators/  DataFrame -> DataFrame building blocks (joins, windows, checks)
    plans/      complete models built from the operators
    streaming/  Structured Streaming versions of the incremental models
    jobs        one (spark, source_dir) -> DataFrame entry point per model
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions and classes by value.

    UDFs and mapInPandas functions then carry their code with each task, so
    executors need not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
