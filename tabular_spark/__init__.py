"""DataFrame operators and jobs for cleaning, profiling and modelling tables on Spark.

Subpackages:

* ``sources``   - table readers, validated ingestion and writers.
* ``functions`` - column expressions (parsing, binning, hashing, densities).
* ``operators`` - DataFrame-in / DataFrame-out building blocks (audits,
  profiles, ordering, features, splits, models, text factorisation).
* ``plans``     - end-to-end jobs over the content-app logs and model studies.
* ``streaming`` - incremental versions of the log jobs.
"""

from tabular_spark.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
