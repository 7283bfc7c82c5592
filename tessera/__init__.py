"""tessera: tabular profiling, cleaning, feature and modelling jobs on Apache Spark.

Reports are functions from DataFrames to DataFrames; anything that learns from
data fits a small state on the cluster and applies it as a lazy projection.
Only results bounded by the number of columns, levels or parameters are ever
brought to the Spark driver.
"""

__version__ = "0.1.0"
