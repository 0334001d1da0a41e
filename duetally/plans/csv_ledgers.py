"""Ingest a ledger that a creditor delivers as one large CSV file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from duetally.errors import require_list
from duetally.operators.columns import plain_name, require_columns
from duetally.plans.runs import Run
from duetally.sources.files import read_csv_records
from duetally.sources.unpacking import Dialect


def large_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    separator: str = ";",
    encoding: str = "utf-8",
    required: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Read a large CSV ledger in parallel and store all values with their record numbers.

    `path` defaults to builder_ledger.csv in the input directory. `record_no` starts at 1 and
    follows file order, regardless of input partitioning. `required` lists mandatory headers,
    ignoring case and surrounding whitespace; nothing is written if any is missing.
    """
    run, path = (
        Run(spark, data_dir, **options),
        path or f"{data_dir}/builder_ledger.csv",
    )
    with run.output("csv_ledger") as out:

        def write_records(df: DataFrame) -> DataFrame:
            require_columns(
                df, map(plain_name, require_list("required", required)), path
            )
            out.metrics |= {"source": path, "columns": df.columns[1:]}
            return out.store(df, rows_out=count("*"))

        return read_csv_records(
            spark, path, Dialect(separator, encoding), run.multiline, write_records
        )
