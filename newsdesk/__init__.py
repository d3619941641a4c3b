"""newsdesk: Spark jobs for Korean news and listed-company analytics.

The package turns stored web pages and scraped article rows into clean,
deduplicated articles, classifies them by industry, extracts keywords and
company mentions, joins company registries to market capitalisation and
produces per-industry reports.  Every job is a function from DataFrames to a
DataFrame so that Catalyst sees one plan per report.

Layout:

* ``functions``  column expressions (dates, text, codes, hashing, numbers)
* ``operators``  reusable DataFrame building blocks (filters, ranking,
  sampling, as-of lookup, HTML extraction, entities, keywords, classifier)
* ``sources``    table readers and writers (Parquet, CSV, XML, JSON, JDBC)
* ``plans``      the jobs and reports, each with a ``*_job`` entry point that
  reads tables from a folder
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
