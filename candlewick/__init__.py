"""candlewick: market-signal analytics on Spark.

Daily price bars for many symbols are cleaned, turned into technical
indicators and forward labels, scored by boosted-tree models, evaluated as
classifiers and as trading rules, sized into positions and screened, all as
DataFrame jobs that partition by symbol and let Catalyst plan the work.
"""

__version__ = "0.1.0"
