"""End-to-end jobs over a folder of stored tables.

Each query function takes ``(spark, data_dir)``, reads the tables it needs
with declared schemas and returns a lazy DataFrame. Jobs with file outputs
also take an output folder. Reference SQL for a query, where its result can be
stated in SQL, sits beside the code as ``<query>.sql``; the tests run it in
DuckDB over the same tables and compare.
"""
