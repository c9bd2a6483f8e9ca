"""ferry: schema-agnostic PySpark jobs for reconciling and moving vehicle records.

The package is organised the way a Spark job is: ``sources`` read tables,
``functions`` build column expressions, ``operators`` turn DataFrames into
DataFrames, ``sinks`` write them, ``plans`` compose whole jobs over a folder
of tables and ``streaming`` keeps the same results current as input arrives.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
