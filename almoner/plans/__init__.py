"""End-to-end jobs that read a data directory and return a DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that write data also accept ``output``, the
target directory, which defaults to a new directory under ``spark.checkpoint.dir``.
Jobs that return full filings pack the 37 component amounts into the ``components`` array column.
"""
