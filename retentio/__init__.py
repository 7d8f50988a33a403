"""retentio: subscriber churn, lifetime value and retention-campaign analytics on Spark.

The package turns raw subscription data (payments, daily listening logs,
member records and churn labels) into point-in-time features, segments,
churn scores, twelve-month lifetime value and campaign return, as lazy
DataFrame plans that Catalyst optimises and that scale with the cluster.

Layout:

* ``retentio.functions``  column-expression helpers (dates, safe maths, hashing, formatting)
* ``retentio.sources``    declared schemas, raw-table readers, table and report sinks
* ``retentio.operators``  DataFrame -> DataFrame building blocks
* ``retentio.plans``      end-to-end jobs that read raw tables and store results
* ``retentio.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

#: The as-of date of every feature: nothing dated later may influence a feature.
DEFAULT_CUTOFF = "2017-02-28"
