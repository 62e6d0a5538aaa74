"""Auditable history for anti-money-laundering transaction labels, on Spark.

``sources`` reads the source tables; ``operators`` provides DataFrame transformations built on the column
expressions in ``functions``; ``storage`` persists the results. ``plans``, ``streaming`` and
``learning`` compose them into jobs.
"""

__version__ = "0.1.0"
