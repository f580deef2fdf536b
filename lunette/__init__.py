"""lunette: a PySpark engine for a spectacle-lens catalogue and engraving search.

The package turns crawled listing pages into a cleaned star schema, answers
catalogue lookups and searches, prepares labelled engraving images for
training, runs exact and approximate vector search with retrieval metrics, and
monitors the matching service's predictions in batch and as a stream.

Every job is a function over DataFrames; paths are always arguments.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
