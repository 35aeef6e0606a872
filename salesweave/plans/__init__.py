"""Job definitions, grouped by subject area.

Each module contains DataFrame transformations and, for each job, a ``run_<job>(spark, data_dir)``
entry point that reads a directory of raw tables and returns the result. Jobs that write tables
accept a ``lake_dir`` and otherwise create a new lake in the cluster's shared directory.
``salesweave.jobs`` discovers these entry points by name.
"""
