"""retailstar: a Spark-native warehouse for a retailer's departmental feeds.

Raw department files are staged as text, cleaned into typed operational
tables (the ODS) and loaded into a star schema of customer, product,
merchant, staff, campaign and calendar dimensions with sales, order-delivery
and campaign-response facts. Every step is a DataFrame transformation, so
Catalyst plans it and the cluster runs it.

Entry points:

* :class:`retailstar.plans.warehouse.Warehouse` builds any table lazily from
  a folder of staged tables.
* :func:`retailstar.plans.warehouse.build_warehouse` runs the whole load and
  writes every layer.
* :mod:`retailstar.sources.staging` turns department files into staging
  tables; :mod:`retailstar.streaming` loads them incrementally.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
