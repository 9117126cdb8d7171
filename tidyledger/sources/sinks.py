"""Writers for cleaned tables and for the changes that streams bring.

Parquet files cannot be updated in place, and overwriting a path that is
also being read deletes the input before the job has read it. Every writer
of a whole table therefore writes to a location that does not exist yet and
returns the rows as read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new Parquet ``path`` and return it read back.

    An existing ``path`` raises and is left untouched.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_by_year(df: DataFrame, path: str, date_col: str = "SaleDates") -> DataFrame:
    """Write ``df`` to a new ``path`` laid out by calendar year of ``date_col``.

    Readers that filter on ``sale_year`` skip whole folders. NULL dates go to
    their own partition. Returns the rows read back, without the layout
    column. An existing ``path`` raises and is left untouched.
    """
    laid_out = df.withColumn("sale_year", F.year(F.col(date_col)))
    laid_out.write.mode("errorifexists").partitionBy("sale_year").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise if there is anything at ``path``.

    Parquet writers check this themselves, but a catalog table takes over what its path holds.
    """
    try:
        spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        raise FileExistsError(f"{path} exists")


def write_bucketed(df: DataFrame, table: str, path: str, column: str, buckets: int) -> DataFrame:
    """Store ``df`` at a new ``path`` in buckets by ``column``, as ``table`` of the session's catalog.

    Later joins and aggregations on ``column`` read it without moving its rows.
    Each task writes whole buckets, sorted. A table or path that exists raises
    and is left untouched.
    """
    refuse_existing(df.sparkSession, path)
    dealt = df.repartition(buckets, column)
    dealt.write.mode("errorifexists").bucketBy(buckets, column).sortBy(column).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Add the rows of one micro-batch to the table at ``path``, as its partition ``batch_id``.

    Only this partition is written, so a batch costs what it holds. One that is
    repeated after a failure replaces what it wrote before.
    """
    numbered = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str, before: int | None = None) -> DataFrame:
    """The rows of all batches at ``path``, or of those before one, with their ``batch_id``.

    Without any batch yet, the table is empty.
    """
    columns = spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))
    try:
        rows = spark.read.schema(columns.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return columns
    return rows if before is None else rows.where(F.col("batch_id") < before)
