"""Declared-schema scans of the depletion, catalog and request tables.

A folder of tables holds one Parquet dataset per table, named
``<table>.parquet``.  Every read binds columns by name to a declared schema
and refuses files whose stored schema lacks a column or stores it with
another type, so a changed upstream export fails loudly instead of turning
into NULL columns.  Only footers are read for the check, those of many files on the
executors; the scan itself stays lazy, so filters and projections still reach Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.session import ship_by_value

ship_by_value(__name__)

DEPLETIONS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("mkt_cd", T.StringType()),
        T.StructField("tdlinx_store_cd", T.StringType()),
        T.StructField("master_pkg_sku_cd", T.StringType()),
        T.StructField("l90_ty_qty", T.DoubleType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("l90_ly_qty", T.DoubleType()),
        T.StructField("l90_ty_amt", T.DoubleType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("master_sku_cd", T.StringType()),
        T.StructField("master_sku_dsc", T.StringType()),
        T.StructField("master_pkg_cd", T.StringType()),
        T.StructField("stock_type_cd", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("tdlinx_store_cd", T.StringType()),
        T.StructField("mkt_cd", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
    ]
)


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


#: How Parquet files store the declared types: physical and logical type.
STORED_TYPES = {
    "bigint": ("INT64 NONE", "INT64 INT"),
    "int": ("INT32 NONE", "INT32 INT"),
    "double": ("DOUBLE NONE",),
    "string": ("BYTE_ARRAY STRING",),
    "date": ("INT32 DATE",),
    "timestamp": ("INT64 TIMESTAMP", "INT96 NONE"),
}


def _file_problems(schema: T.StructType):
    """For each file the columns that it lacks or stores with another type, or "unread" where this worker cannot open it."""
    wanted = {f.name: (f.dataType.simpleString(), STORED_TYPES[f.dataType.simpleString()]) for f in schema.fields}

    def problems(uri: str) -> str:
        try:
            files, path = pyarrow.fs.FileSystem.from_uri(uri)
            with files.open_input_file(path) as handle:
                columns = pq.ParquetFile(handle).schema
        except (pa.ArrowException, OSError, ImportError):
            return "unread"
        stored = {c.name: f"{c.physical_type} {c.logical_type.type}" for c in (columns.column(i) for i in range(len(columns)))}
        return "; ".join(f"missing column {name}" if name not in stored else f"column {name} is stored as {stored[name]}, expected {kind}"
                         for name, (kind, kinds) in wanted.items() if stored.get(name) not in kinds)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("problem", pa.array([problems(uri) for uri in batch.column(0).to_pylist()], pa.string()))

    return check


def check_files(spark: SparkSession, files: Sequence[str], schema: T.StructType) -> None:
    """Fail unless every Parquet file carries the declared columns and types."""
    if not files:
        return
    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), spark.sparkContext.defaultParallelism))
    for file, problem in listed.mapInArrow(_file_problems(schema), "file string, problem string").where("problem != ''").collect():
        if problem == "unread":  # a store that only Spark's readers know
            check_schema(spark.read.parquet(file).schema, schema, file)
        else:
            raise SchemaMismatch(f"{file}: {problem}")


def check_parquet(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Fail unless all of the Parquet dataset at ``path`` carries the declared columns and types."""
    stored = spark.read.parquet(path)
    check_schema(stored.schema, schema, path)
    files = stored.inputFiles()
    if len(files) > 1:
        check_files(spark, files, schema)


def read_parquet_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet at ``path`` with ``schema``, failing on a missing or retyped column in any file."""
    check_parquet(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_table_declared(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """A catalog table (``db.table``) bound to ``schema``; fails on a missing or retyped column."""
    df = spark.read.table(name)
    check_schema(df.schema, schema, name)
    return df.select(*[f.name for f in schema.fields])


def read_jdbc_declared(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    **properties: str,
) -> DataFrame:
    """A warehouse table over JDBC, bound to ``schema``.

    With ``partition_column`` (a numeric column such as ``load_id``) and its
    bounds, Spark reads ``num_partitions`` ranges in parallel instead of one
    connection pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.options(**properties).load()
    check_schema(df.schema, schema, table)
    return df.select(*[f.name for f in schema.fields])


def read_depletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored depletion row, repeats kept, values unchanged."""
    return read_parquet_declared(spark, table_path(tables_dir, "store_depletions"), DEPLETIONS_SCHEMA)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product catalog as loaded from the product information file."""
    return read_parquet_declared(spark, table_path(tables_dir, "product_catalog"), CATALOG_SCHEMA)


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for a store's top-N new products."""
    return read_parquet_declared(spark, table_path(tables_dir, "store_requests"), REQUESTS_SCHEMA)


def read_depletions_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole depletion table as the jobs load their facts."""
    return read_depletions(spark, tables_dir)
