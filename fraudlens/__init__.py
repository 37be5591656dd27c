"""fraudlens: rare-event (fraud) analytics on Spark DataFrames.

The library profiles a transaction table, prepares model features, splits and
samples it reproducibly, weights the rare class, fits MLlib trees, forests and
regularised logistic models, combines them into voting and bagged ensembles and
evaluates the predictions. Every step is a DataFrame or ``pyspark.ml``
operation, so the rows stay distributed; only category dictionaries, class
counts, model parameters and metric rows ever reach the Spark driver.

Layout:

* ``fraudlens.sources``    - table readers, the raw-CSV reader and its checks
* ``fraudlens.functions``  - column expressions: seeded hashes, votes, rates
* ``fraudlens.operators``  - DataFrame -> DataFrame operators and estimators
* ``fraudlens.plans``      - end-to-end jobs over a folder of tables
* ``fraudlens.streaming``  - restart-safe Structured Streaming monitors
"""

__version__ = "0.1.0"
