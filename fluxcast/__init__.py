"""fluxcast: demand forecasting on monthly panels and power regression on plant sensor readings.

The library is a set of plain ``DataFrame -> DataFrame`` functions and ``pyspark.ml`` estimators:

* ``fluxcast.sources``   - declared table schemas, CSV readers and writers, prediction export.
* ``fluxcast.functions`` - column-level helpers (decimal-comma parsing, month names, clipping, bins).
* ``fluxcast.operators`` - relational building blocks: cleaning, imputation, panels, windows,
  encodings, splits, profiling, metrics, models and model selection.
* ``fluxcast.plans``     - end-to-end jobs built from the operators, one function per job.
* ``fluxcast.streaming`` - the continuous version of sensor cleaning.
"""

__version__ = "0.1.0"
