"""Vendor-payment risk analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` the two
forest models, ``sources`` readers and writers, ``plans`` the batch jobs, ``streaming`` the streaming jobs
and ``queries`` an entry point for each report or job.
"""

__version__ = "0.1.0"
