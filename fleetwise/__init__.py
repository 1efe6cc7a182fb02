"""fleetwise: fleet analytics and SQL-definition catalog jobs on PySpark.

The package turns a daily vehicle snapshot, an assignment history and a few
lookup tables into an analysis-ready fleet fact table, and analyses a folder of
SQL view definitions against a warehouse catalog (lineage, drift, grants).

Layout:
    sources    declared table schemas and readers
    functions  column-level helpers (dates, text)
    operators  reusable DataFrame operators (spines, interval expansion,
               forward fill, latest-version merge, graph reachability, ...)
    plans      the fleet and catalog jobs built from those operators
    streaming  incremental, restartable versions of the merge and fact jobs
"""

DEFAULT_AS_OF = "2024-07-01"

__all__ = ["DEFAULT_AS_OF"]
