"""feeledger: vendor fee, penalty, contract and ads analytics on Spark.

Every job is a function from DataFrames (or a data folder) to a DataFrame.
Nothing is collected to the driver; Catalyst and AQE choose the physical plan.
"""

__all__ = ["session"]
