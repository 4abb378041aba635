"""walletguard: fraud analytics for mobile-money transfer tables on Apache Spark.

Every public function takes and returns Spark DataFrames.  Row features are
Catalyst expressions, fitted statistics are keyed DataFrames joined back to
the rows, and models are MLlib pipelines, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
