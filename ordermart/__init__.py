"""ordermart: an order-delivery warehouse built as Spark DataFrame jobs.

Raw marketplace feeds (orders, order lines, customers, sellers, geolocation) are
staged as text, cleaned, turned into a calendar, two keyed dimensions and an
order-level delivery fact, checked against load-time constraints, published
atomically, and audited by a suite of data-quality checks.

The usual entry points::

    from ordermart import refresh_warehouse, published_warehouse, reports
"""
from ordermart.plans.refresh import published_warehouse, refresh_warehouse

__version__ = "0.1.0"

__all__ = ["published_warehouse", "refresh_warehouse"]
