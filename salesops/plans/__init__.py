"""Reports and change jobs.

Each module pairs DataFrame-level functions (tables in, result out) with a
function of ``(spark, data_dir)`` that reads the raw tables and runs them. Where
the result can be stated in plain SQL, a ``<NAME>_SQL`` constant beside the job
gives that statement over views named like the raw tables; the tests compare
both.
"""
