"""tessera: table profiling, classical machine learning and series analysis on Spark.

Every operator takes and returns Spark DataFrames. Fitting an estimator returns a small
parameter object (a few centroids, a d x d matrix, a node table) whose scoring step is a
plain column expression, so nothing that grows with the data passes through the driver.
"""

__version__ = "0.1.0"
