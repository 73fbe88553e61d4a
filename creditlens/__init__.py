"""creditlens: credit-risk analytics for loan portfolios on Apache Spark.

The library turns raw loan-application deliveries into a cleaned, deduplicated
star schema, audits its quality, reports default rates, pricing gaps and
correlations by segment, and trains, evaluates and applies default models.
Every operator is a lazy ``DataFrame -> DataFrame`` transformation built from
Spark SQL functions, so Catalyst plans the joins, shuffles and scans.
"""

__version__ = "0.1.0"
