"""ledgerline: dimensional ETL and inventory reporting on Spark DataFrames.

The library turns staged, all-text movement and geography rows into keyed
dimensions, a typed fact table and reports, using only DataFrame and Spark SQL
operations so that Catalyst plans every step and the work scales with the
cluster.
"""

__all__ = ["session", "functions", "operators", "plans", "sources", "streaming"]
