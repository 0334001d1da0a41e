"""Store cleaning results bucketed by key, so that later joins on the key need no shuffle.

Spark reads bucketing metadata from the catalog. A table is registered only while the files are
written or opened, so any later session can read them and no catalog entries are left behind.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from duetally.filesystem import FileSystem
from duetally.sinks.writers import SEGMENT_FOLDER


def write_bucketed_treatment(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write rows partitioned by `outcome`, with one file per bucket, sorted by key.

    Valid rows must be unique by key. Rejected rows may all share one key, so they are bucketed by
    a hash of the whole row instead to avoid skew.
    """
    spark = df.sparkSession
    keyed_df = df.selectExpr(
        "*", "IF(motivo IS NULL, chave, string(xxhash64(*))) AS _dealt_by"
    )
    repartitioned_df = keyed_df.repartition(num_buckets, "_dealt_by")
    writer = repartitioned_df.withColumn(SEGMENT_FOLDER, col("outcome")).write
    with _temp_table_name(spark) as name:
        writer.partitionBy(SEGMENT_FOLDER).bucketBy(num_buckets, "_dealt_by").sortBy(
            "_dealt_by"
        )
        writer.saveAsTable(
            name, "parquet", path=FileSystem(spark, path).qualified(path)
        )


def read_bucketed_treatment(
    spark: SparkSession, path: str, ddl: str, num_buckets: int
) -> DataFrame:
    """Read valid and rejected rows, preserving bucketing by chave for valid rows (null motivo).

    Each union branch makes motivo provably null or non-null, so Catalyst can prune the branch that
    a filter excludes.
    """
    fs = FileSystem(spark, path)
    location = f"{path}/{SEGMENT_FOLDER}=treated"
    df = spark.read.schema(f"{ddl}, {SEGMENT_FOLDER} string").parquet(path)
    rejected_df = df.filter(col(SEGMENT_FOLDER) == "rejected").drop(SEGMENT_FOLDER)
    if not fs.exists(location):
        return rejected_df
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({ddl}, _dealt_by string) USING parquet CLUSTERED BY (_dealt_by)"
            f" SORTED BY (_dealt_by) INTO {num_buckets} BUCKETS LOCATION :location",
            {"location": fs.qualified(location)},
        )
        overrides = {"motivo": lit(None).cast("string"), "chave": col("_dealt_by")}
        valid_df = spark.table(name).withColumns(overrides).drop("_dealt_by")
    return valid_df.unionByName(rejected_df.fillna({"motivo": ""}))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table, which keeps its files."""
    name = f"duetally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
