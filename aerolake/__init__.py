"""aerolake: hourly station measurements on Spark.

Ingests saved source pages and yearly files into one long observations
store, answers time-range and availability queries, shapes dashboard
panels, and checks and repairs data quality. Every function takes and
returns Spark DataFrames; nothing is collected to the driver except
bounded metadata (lists of touched partitions, schema facts).
"""

__version__ = "0.1.0"
