"""End-to-end jobs over a folder of stored tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs, runs the operators and, where the job stores something,
writes a new snapshot under the shared folder and returns it read back.
"""
