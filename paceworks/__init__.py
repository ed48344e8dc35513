"""Sales-performance reporting for a hotel and travel group, built as Spark jobs.

The package turns booked-stay snapshots, actual stays, ledger postings,
budgets, central-reservation-system bookings and versioned web-shop
records into reporting tables: booking pace against budget and last year,
pickup, sales credit by owner, order payments and the dimensions that go
with them.

Layout:

* ``sources``   -- declared table schemas, readers and table writers.
* ``functions`` -- column expressions: ordered rule sets, text, dates, JSON.
* ``operators`` -- reusable DataFrame operators (version resolution,
  lookups, reshaping, the pace lens expansion, quarantine splits).
* ``plans``     -- the reporting jobs, each a function of DataFrames plus a
  job wrapper taking ``(spark, source_dir)``.
* ``streaming`` -- Structured Streaming jobs that maintain current tables.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
