"""starmart: Spark jobs that turn raw CRM and ERP extracts into a sales star schema.

The package is organised by what each layer of code does:

* ``starmart.functions`` - Column -> Column rules (trimming, recoding, key
  conformance, date and number repair).  Every rule is a Spark built-in
  expression, so it stays inside whole-stage code generation.
* ``starmart.operators`` - DataFrame -> DataFrame building blocks (trimming
  every text column, renames, dense surrogate keys, as-of lookups, itemset
  counting, connected components).
* ``starmart.sources`` - reading source tables and CSV extracts, publishing
  and reading back warehouse tables.
* ``starmart.plans`` - the bronze, silver and gold table jobs and the
  analytics, audit and feed jobs built on them.
* ``starmart.streaming`` - Structured Streaming ingestion of the daily sales
  delta feed.
* ``starmart.cli`` - command line for the warehouse refresh and the feed stream.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
