"""creditlens: wallet credit scoring for a lending protocol's transaction log, on Spark.

The library reads the protocol's exported transaction records (nested fields as
JSON text), reduces them to one behavioural feature row per wallet, combines
eight features into an explainable 0..1000 credit score with a configurable
scorecard, and reports score bands, leaderboards, cohorts and validation
summaries. Every step is a DataFrame transformation built from Spark's own
expressions, so the same code runs on a laptop or a cluster.

Modules:

* ``creditlens.config``     schemas, action vocabulary, the default scorecard
* ``creditlens.functions``  Column-level functions (JSON unwrapping, guards, text)
* ``creditlens.sources``    table readers, JSON-lines scanning, the score sink
* ``creditlens.operators``  preparation, features, scoring, reports, validation
* ``creditlens.plans``      whole jobs over a dataset folder, ``(spark, dir) -> DataFrame``
* ``creditlens.streaming``  the feature, score and daily-total jobs as streams
"""

__version__ = "0.1.0"
