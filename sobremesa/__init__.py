"""Spark analytics jobs for a restaurant ordering and booking service.

Every job is a function ``job(spark, source, ...) -> DataFrame``. Jobs that write tables also take
``output``; if omitted, they write to a scratch directory that exists for the lifetime of the application.
"""

__version__ = "0.1.0"
