"""Multi-account personal-finance ledger analytics on Apache Spark.

The package turns raw ledger tables (expenses, income, savings), maintenance
requests, free-text entries, watchlists and daily price bars into clean
ledgers, rollups, rankings, report tables and quote tables.  Every job is a
DataFrame-to-DataFrame function; nothing is collected to the Spark driver.

Layout:

* ``functions`` - column expressions (labels, amounts, dates, text formats).
* ``sources``   - readers and writers with explicit schemas.
* ``operators`` - the batch jobs (ingest, rollups, rankings, reports, ...).
* ``plans``     - end-to-end jobs and the named queries over a table folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
