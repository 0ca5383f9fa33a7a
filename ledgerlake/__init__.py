"""ledgerlake: a retail lakehouse built on PySpark.

Raw invoice lines land as files; ledgerlake turns them into a bronze copy, a
cleaned silver table and a gold star schema, builds sales and customer marts,
checks the lake before it is loaded into a warehouse, and profiles spreadsheet
extracts.  Every operator is a DataFrame -> DataFrame function that Catalyst
plans; only sinks, pipelines and checks trigger Spark actions.
"""

__version__ = "0.1.0"
