"""shopframe: online-shop data jobs on Spark.

Typed loading and validation of shop tables, JSON queries, catalog search,
revenue reports and batch order placement, all expressed as DataFrame plans.
"""

__version__ = "0.1.0"
