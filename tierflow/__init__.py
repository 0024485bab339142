"""tierflow: layered (bronze, silver, gold) cleaning and reporting of app-store exports on Spark.

The package turns two raw CSV exports, app listings and user reviews, into typed, validated
tables and two reports: the mean rating per category and the mean review sentiment per app.

Subpackages:

* ``functions`` -- column expressions (number and date parsing, exact rounding, labels).
* ``operators`` -- DataFrame-to-DataFrame steps: cleaning, profiling, quality checks,
  skew-aware joins, sketches and the review sentiment classifier.
* ``sources`` -- readers and writers: CSV exports, stored layer tables, catalog tables,
  file manifests.
* ``plans`` -- the layer jobs and the report queries built from the operators.
* ``streaming`` -- Structured Streaming versions of the ingest, cleaning and report jobs.
"""

__version__ = "0.1.0"
