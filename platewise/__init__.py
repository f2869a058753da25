"""platewise: an incremental warehouse for a food-delivery business, built on Spark.

Raw feeds (bonus-system rows and outbox events, order-system documents, delivery-API
records) are staged behind load cursors, decoded, modelled as versioned dimensions and a
reconciled sales fact, checked for integrity, and summarised as daily restaurant
settlements and monthly courier payouts in exact decimal arithmetic.

Layout:

- ``functions``: column expressions (payload decoding, money, calendar and epochs).
- ``operators``: generic DataFrame operators (ids, versions, merges, cursors, checks).
- ``sources``: readers for the raw feeds and the staging extracts.
- ``plans``: the warehouse transforms, reports, diagnostics and the scheduled load.
- ``streaming``: Structured Streaming variants of staging and the reports.
- ``jobs``: one callable per published job, taking ``(spark, source_dir)``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
