"""claimscope: insurance book analytics on Apache Spark.

Claim and premium reports, fraud summaries, claim anomaly scoring, customer
value and segmentation, table profiling and a boosted-tree classifier, all
written as lazy DataFrame plans that Spark partitions, shuffles and optimises.
"""

__version__ = "0.1.0"
