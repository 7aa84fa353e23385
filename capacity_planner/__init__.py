"""Reserved-capacity planning for a provisioned key-value database service, on Spark.

The package turns a raw price list into comparable reserved offers, curates
billing line items into current, hourly, gap-free usage series, and
recommends how many capacity blocks to reserve per region, usage type and
lease term.  Every step is a DataFrame transformation built from Spark's own
functions, so Catalyst plans it and executors run it.

Layout:

* ``sources``    -- readers and writers: price-list CSV, usage report, offers
  table, region prefixes, catalog declarations.
* ``functions``  -- reusable column expressions (hour truncation, usage-type
  parsing, safe arithmetic).
* ``operators``  -- DataFrame-to-DataFrame building blocks: pricing, line-item
  curation, hourly series, level curves, sizing, costing, profiles.
* ``plans``      -- end-to-end jobs that read named tables from a folder and
  return a result DataFrame.
* ``streaming``  -- incremental ingestion of report deliveries with
  Structured Streaming.
"""

from capacity_planner.params import PlanParams

__all__ = ["PlanParams"]
