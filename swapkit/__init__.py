"""swapkit: Spark jobs for operations analytics of a battery-swap network.

The package cleans raw device, asset and ticket tables, computes network,
station, cohort and unit-economics KPIs, and runs distributed statistical
inference over them.  Every public job is a function from DataFrames (or a
data directory) and parameters to a DataFrame, so Catalyst plans the whole
computation and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends them to
    Python workers, so executors need no installed copy of the package."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
