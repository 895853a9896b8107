"""roomreel: load-and-report jobs for a dormitory and a film-rental business, on Spark.

The package is organised by role:

* ``sources``    - declared table schemas, readers, the dorm JSON element parser, JDBC copy.
* ``functions``  - column expressions (calendar years, exact hours, city labels).
* ``operators``  - reusable DataFrame building blocks (top-k, first-row-wins, graph
                   iterations, running totals, key checks).
* ``plans``      - the reports and jobs themselves, as functions of DataFrames.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
* ``jobs``       - one runnable entry point per job, taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
