"""Batch jobs, grouped by subject.

Each module contains DataFrame transformations, and jobs that take a SparkSession and the input
table folder. Jobs that write data also take an `output` folder, which defaults to a new subfolder
of the shared folder. Where a job's result can be expressed in SQL, a DuckDB query named after
the job is stored next to the module.
"""
