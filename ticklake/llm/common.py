"""What the corpus operators share: row identities, stored intermediates, numbering, normal forms."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..storage import shared_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: With the space, what separates words.
OTHER_GAPS = "\t\n\v\f\r"
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs no recomputation
    of what came before, and values that a re-run could change stay fixed.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def text_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run inside hand at most ``rows`` rows at a time to Python.

    Spark's default of 10,000 suits numbers. As many texts take tens of MB, several
    times over: in the JVM's Arrow buffers and in the worker, for each task of an executor.
    """
    before = spark.conf.get(ARROW_ROWS)
    if not 0 < int(before) <= rows:
        spark.conf.set(ARROW_ROWS, rows)
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def addressable(df: DataFrame) -> DataFrame:
    """``df`` itself if its rows have places in Parquet files, else a stored copy."""
    try:
        df.select(df.metadataColumn("_metadata")["row_index"])
        return df
    except AnalysisException:
        return stored(df, "rows")


def with_row(df: DataFrame, *columns: Column, name: str = "row") -> DataFrame:
    """``columns`` (all, if none are named) and every row's identity, ``struct<file, at>``.

    The identity is the row's place in its Parquet file, equal in each evaluation.
    Ids in the data may be null or repeated; this never is. Two jobs over the same
    rows see the same identities if ``df`` went through ``addressable`` first.
    """
    df = addressable(df)
    file = df.metadataColumn("_metadata")  # also where the data have a column of that name
    return df.select(*(columns or ["*"]), F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("at")).alias(name))


def text_of(column: str) -> Column:
    """The text, null as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. For plain ASCII ``lower`` does the same, faster."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased. Splitting at one plain character needs no pattern."""
    text = ascii_lower(text)
    for gap in OTHER_GAPS:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def numbered(df: DataFrame, group: str, row: str, name: str, slices: int = 256) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each ``group``, in no particular order.

    A group may hold most of the rows, so it is split by the row identity into
    ``slices`` parts that are numbered apart; each part starts where the counts of
    the parts before it end. The counts are read from ``group`` and ``row`` alone.
    """
    part = fresh(df, "part")
    before = fresh(df, "before")
    df = df.withColumn(part, F.pmod(F.xxhash64(row), F.lit(slices)))
    counts = df.groupBy(group, part).agg(F.count(F.lit(1)).alias(before))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    return (
        df.withColumn(name, F.row_number().over(Window.partitionBy(group, part).orderBy(row)) - 1)
        .join(starts, [group, part])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(part, before)
    )


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose identities are in ``dropped`` (column ``row``).

    The identities are stored first, so that their size is known: few enough are
    broadcast, more are joined by a shuffle. ``docs`` must be ``addressable``.
    """
    row = fresh(docs, "row")
    gone = stored(dropped.select(F.col("row").alias(row)), "dropped")
    return with_row(docs, name=row).join(gone, row, "left_anti").select(*docs.columns)
