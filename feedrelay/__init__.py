"""feedrelay: ingest legal-record JSON feeds and deliver their records as documents, on Spark.

The library is a set of DataFrame-to-DataFrame functions:

* ``sources``   - declared schemas and readers for the landed tables, landing and archive writers.
* ``functions`` - column expressions: JSON envelopes and records, dates, case numbers, text folding,
  postback frames and HTML form state.
* ``operators`` - reusable steps: unwrap polls into records, shape payloads, ledger state,
  acknowledgements, delivery through a pluggable transport, connected components, similarity.
* ``plans``     - the jobs a data team runs, one function per report or run, each taking DataFrames,
  plus a ``*_job(spark, tables_dir)`` form that reads the tables itself.
* ``streaming`` - Structured Streaming versions of the relay and of the incremental tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

import sys as _sys

try:
    # Python steps (pandas UDFs, mapInArrow functions) run on executors that may not have this
    # package installed; ship its functions by value inside the task closures.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # pyspark without its bundled cloudpickle: functions ship by reference
    pass
