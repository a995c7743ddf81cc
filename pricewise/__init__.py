"""Catalog and price-history analytics for a console-store crawl, on Spark.

The package turns a raw crawl dump (three loosely typed provider objects per
record, stored as JSON text) and a feed of price-history entries into a
conformed catalog, merged price histories, censored discount targets,
engineered features, exploration reports and trained models.  Every operator
is a DataFrame transformation, so Catalyst plans and distributes the work.
"""

AS_OF = "2025-11-01"
