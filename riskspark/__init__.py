"""riskspark: binary clinical risk prediction as Spark DataFrame jobs.

The package profiles and cleans encounter tables, builds leakage-safe splits
and features, trains and scores models, evaluates discrimination, calibration
and net benefit, and explains predictions.  Every operator is a function from
DataFrames to a DataFrame; the jobs in :mod:`riskspark.plans` read a folder of
Parquet tables and wire the operators together.

Subpackages:

* ``sources``   -- table readers, CSV upload decoding, JSON request parsing, sinks
* ``functions`` -- column expressions (missing values, hashing, recoding, text)
* ``operators`` -- DataFrame operators (profiling, splitting, features, scoring,
  evaluation, ranking, explanation, storage rules, training)
* ``plans``     -- end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` -- Structured Streaming versions of the scoring and log jobs
"""

__version__ = "0.1.0"
