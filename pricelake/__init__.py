"""pricelake: commodity price landing, cleaning, star-schema loading, checks and analytics on Spark.

Every transform is a lazy ``DataFrame -> DataFrame`` function; only the writers in
``pricelake.plans`` and ``pricelake.streaming`` run Spark actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
