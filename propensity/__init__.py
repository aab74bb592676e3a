"""Propensity analytics on Spark: predict a binary outcome per entity from its activity.

``functions``, ``operators``, ``sources`` and ``ml`` are building blocks that take table and
column names as arguments. ``delivery`` uses them to predict whether a local business offers
delivery or takeout, and ``plans`` and ``streaming`` contain the jobs for that use case.
"""

__version__ = "0.1.0"
