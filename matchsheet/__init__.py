"""matchsheet: turn stored tournament web pages into clean, keyed relational tables with Spark.

The library reads a corpus of stored pages (and, where available, the cells already pulled out of
their tables and match boxes), cleans names, dates, scores and counts with built-in Spark
expressions, labels rows by their position on a page, builds tournament, team and player
dimensions plus roster, match and group facts, reports integrity problems and publishes the result.

Modules:

- ``sources``   typed table reads, page selection, CSV / catalog / JDBC sinks
- ``functions`` column expressions for cleaning text, numbers and dates
- ``operators`` HTML extractors, positional labelling, dense ids, integrity checks
- ``plans``     the named jobs, each a function of ``(spark, root)`` returning a DataFrame
- ``streaming`` the incremental "latest good fetch per url" job
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
