"""marketlens: commerce analytics jobs on Spark DataFrames.

The package rebuilds a shop's analytics work as Spark jobs: flattening a category
tree into a SKU catalog, ranking favourited categories per hour and per user,
shop KPIs over a clickstream, Data Vault loads, A/B-test evaluation, listing
cleaning and profiling, typed file loads and topic ingestion with Structured
Streaming.

Layout:

* ``functions``  -- Column expressions (ids, hashes, time parts, serving keys).
* ``operators``  -- reusable DataFrame operators (hierarchy walk, top-k per group,
  distributed running sums and exact quantiles, rank tests, profiling, cleaning).
* ``sources``    -- readers and writers (files, tables, JDBC, typed CSV loads).
* ``plans``      -- the workload jobs, composed from the pieces above; each has a
  ``run_*`` entry point taking ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming jobs over topic records and events.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
