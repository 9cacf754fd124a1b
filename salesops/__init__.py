"""salesops: sales reporting and rule-checked bulk changes on Spark DataFrames.

The package is organised as

* ``salesops.model``      - declared schemas of the raw tables;
* ``salesops.sources``    - reading tables with their schemas, publishing results;
* ``salesops.functions``  - column expressions (text, dates, numbers);
* ``salesops.operators``  - DataFrame-in, DataFrame-out building blocks
  (scalable global ranking, extremes, hierarchies, change rules ...);
* ``salesops.plans``      - the reports and change jobs, each a function of
  ``(spark, data_dir)`` plus the DataFrame-level function it wraps;
* ``salesops.streaming``  - the change rules applied to arriving files.
"""

__version__ = "0.1.0"
