"""retailscope: retail sales analytics as Spark DataFrame jobs.

The library answers the standard questions of retail sales analysis (duplicate
removal, revenue breakdowns, customer segments, cohorts, lifetime value,
trends, a calendar and dashboard feeds) with built-in Spark operators, so
the same code runs on a laptop and on a cluster.

Layout:
    sources    typed readers for the sales table, the raw order feed and
               the holiday calendar
    functions  reusable column expressions (business rules, date maths,
               null-safe ratios)
    operators  DataFrame -> DataFrame analytics, grouped by subject
    plans      multi-step jobs that write: views, CSV exports, incremental
               merges, the nightly refresh
    streaming  Structured Streaming versions of the load-time reports
    jobs       one runnable function per report, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
