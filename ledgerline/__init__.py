"""ledgerline: a Spark-native library that takes raw tables through to evaluated predictions.

It profiles and cleans tables, computes grouped, pivoted and yearly summaries, derives
features, makes repeatable splits, fits regression and classification models with
``pyspark.ml``, measures and tunes them, and scores new rows in bulk or as a stream.

Packages:

* ``sources``    -- reading tables with declared schemas (Parquet, CSV).
* ``functions``  -- column expressions: keyword categories, code prefixes, day gaps, seeded hashes.
* ``operators``  -- DataFrame operators: cleaning, profiling, summaries, joins, ranks, sampling,
                    feature encoders and neighbour search.
* ``models``     -- model fits built on ``pyspark.ml`` (polynomial, lasso, logistic, trees,
                    boosting, approximate kernel classifier).
* ``metrics``    -- accuracy, precision/recall, confusion matrix, ROC / PR curves, AUC, R2.
* ``selection``  -- the cross-validation fold loop, grid search, validation curves, diagnosis.
* ``plans``      -- end-to-end jobs over the ticket, tumour, mushroom, card-payment and curve tables.
* ``streaming``  -- scoring tickets as they arrive with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
