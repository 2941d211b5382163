"""mixlens: how the make-up of a group explains its results, as Spark jobs.

The library turns raw season-statistics feeds into curated tables, per-game
rates, rule- or cluster-based segments of entities (players), group-by-segment
exposure matrices (teams by archetype minutes, teams by play-type shares), and
relates those matrices to group outcomes (wins, ratings) with correlation,
least squares with significance tests and backward elimination, linear
discriminant analysis and random forests.

Layout:

* ``mixlens.sources``   -- readers of landed feeds, stores and sinks.
* ``mixlens.functions`` -- column expressions and small numeric helpers.
* ``mixlens.operators`` -- generic DataFrame -> DataFrame operators.
* ``mixlens.plans``     -- the studies and reports, one function per query.
* ``mixlens.streaming`` -- incremental upsert of feed deliveries.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]


def _pickle_by_value() -> None:
    """Ship the package's functions to Python workers inside the task closures.

    Grouped pandas functions refer to helpers of this package; registering it
    for pickling by value means executors need no installed copy of it.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
