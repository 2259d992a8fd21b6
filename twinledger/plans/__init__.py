"""Jobs and analyses, grouped by subject.

Every query is a function of ``(spark, data_dir)`` that reads the Parquet tables in that folder.
Queries that write output also take an ``output_dir``, which defaults to a new subfolder of the
shared folder. The ``sql`` folder next to a module holds the reference SQL queries that the tests
compare its results against.
"""
