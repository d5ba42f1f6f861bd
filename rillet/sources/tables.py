"""Parquet tables of app and device traffic, read in batch or as streams.

Each table lives at ``<base_dir>/<name>.parquet``.  Schemas are explicit so a
stream can be started before any file exists and so that a change in the
files is an error rather than a silent re-typing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "user_actions": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts_s", T.LongType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "feed_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]),
    "reading_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]),
    "shop_receipts": T.StructType([
        T.StructField("receipt_id", T.LongType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("money", T.DoubleType()),
    ]),
    "account_txns": T.StructType([
        T.StructField("txn_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
    ]),
    "metric_points": T.StructType([
        T.StructField("point_id", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.IntegerType()),
    ]),
    "member_profiles": T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table.

    A table is either one parquet file or a folder of parquet files; a folder
    is streamed file by file (``maxFilesPerTrigger``), a single file is one
    micro-batch.  The file source is replayable, so a restarted query resumes
    after the last committed file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a glob, the path may name a file or a folder on any file system.
    return reader.parquet(table_path(base_dir, name)[:-1] + "[t]")


def stored_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job has stored under ``path``; a path that does not exist holds no rows.

    Any other failure is raised: state that cannot be read is not empty state.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


KEPT_BY_JOB = "rows replaced by partition"


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def replace_partitions(rows: DataFrame, table: str, column: str, path: str | None = None,
                       resume: bool = False) -> DataFrame:
    """Put ``rows`` into a named table in place of all rows with the same ``column``.

    Other rows stay, so a report can be written again or corrected in part.  The table is
    partitioned by ``column``.  If there is none of that name, it is made at ``path``, by
    default its place in the warehouse.  Only tables made here are written to, and a path
    that exists without its table only with ``resume``; anything else raises an error.
    """
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists:
        if spark.catalog.getTable(table).description != KEPT_BY_JOB:
            raise ValueError(f"table {table} was not made for replacing its rows")
        detail = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'")
        path = detail.first()["data_type"]
    else:
        path = path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}"
        if not resume and path_exists(spark, path):
            raise ValueError(f"{path} exists, but table {table} does not")
    (rows.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
    if not exists and not rows.isEmpty():
        spark.catalog.createTable(table, path=path, source="parquet", description=KEPT_BY_JOB)
        exists = True
    if exists:
        # New partitions only count once the catalog knows them.
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
