"""Jobs: operator compositions addressed by a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the tables
(``store_depletions.parquet``, ``product_catalog.parquet``,
``store_requests.parquet``) and returns a lazy DataFrame.  Module-level
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test suite runs them in DuckDB as an independent check.
"""
