"""Marketplace order analytics on Spark.

Composable ``DataFrame -> DataFrame`` functions over a nine-table marketplace
model (customers, sellers, products, category lookup, purchase orders, items,
payments, reviews, geolocation): data-quality audits, fulfilment, delivery,
seller, regional and category reports, dashboard marts, per-series demand
forecasts, isolation-forest anomaly flags, CSV exports and streaming ingest.
"""

from marketlens.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
