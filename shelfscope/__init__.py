"""Retail pricing analytics on Spark.

Builds a daily pricing report for an online grocer from order lines, product
and pack masters, promotions, stock flags, costs, competitor prices and app
events. See ``shelfscope.jobs`` for the runnable jobs.
"""

from .config import DEFAULT, ReportConfig

__all__ = ["DEFAULT", "ReportConfig"]
