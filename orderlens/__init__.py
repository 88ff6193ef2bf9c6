"""orderlens: retail order-line analytics as Spark DataFrame operators.

Every operator takes DataFrames and parameters and returns a DataFrame, so the
work is planned by Catalyst and runs on the executors; nothing is pulled to
the Spark driver except one-row summaries and small parameter tables.
"""

__version__ = "0.1.0"
