"""vitrina: catalogue and versioned-review analytics on Spark.

A library of Spark jobs over a maker's product catalogue (monitors and
all-in-one PCs), its component catalogues (processors, graphics chips),
customer accounts, and reviews whose every edit is kept as a new revision.

Layout:

* ``vitrina.sources``    typed table reads, CSV ingestion, snapshot publishing
* ``vitrina.functions``  column expressions (hashing, keyed randomness, parsing)
* ``vitrina.operators``  reusable DataFrame operators (history, checks, deletes)
* ``vitrina.plans``      the named jobs: reports, audits, maintenance, accounts
* ``vitrina.streaming``  Structured Streaming versions of the incremental jobs

Every job is a function ``(spark, data_dir, **params) -> DataFrame`` built only
from DataFrame operations, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
