"""tripscope: Spark jobs for urban bike-share and ride-hail trip analytics.

The package turns raw trip exports into clean, typed trips and then into
count profiles, trend reports and comparisons.  Every operator is a
function from DataFrame to DataFrame built from Spark's own expressions,
so Catalyst can prune columns, push filters into the scans and fuse the
work into whole-stage generated code.

Layout:

* ``functions``  column expressions (line splitting, time parsing,
  calendar parts, hour bands, company names, fees, percent change)
* ``sources``    readers and writers (text lines, zipped archives,
  clean-trip CSV, ride Parquet, report and count files)
* ``operators``  table transformations (cleaning, enrichment, profiles,
  trend reports, summaries, rankings, quantiles, data quality)
* ``plans``      end-to-end jobs over a folder of stored tables
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
