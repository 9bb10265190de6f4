"""Where jobs write tables, and how a write stays safe to replay.

Written tables live under the session's shared checkpoint folder
(``spark.checkpoint.dir``), in ``<root>/ticklake/<table>/<batch>``. A batch
folder is named for the input it was computed from, so re-running a job over
the same input finds its folder complete and does not write again, and no job
ever overwrites a folder that something may be reading.
"""

from __future__ import annotations

import hashlib
import itertools
import re

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/") + "/ticklake"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes stored under a folder."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def _local_form(path: str) -> str:
    """Listings spell local files ``file:/x`` where input lists say ``file:///x``."""
    return re.sub(r"^file:/+", "file:/", path)


def input_digest(*frames: DataFrame, extra: str = "") -> str:
    """Short digest of the files (and their sizes) behind some DataFrames."""
    h = hashlib.sha1(extra.encode())
    for df in frames:
        spark = df.sparkSession
        files = sorted(df.inputFiles())
        # One listing per folder, not one status call per file: inputs can hold
        # millions of files.
        stats = {}
        for parent in sorted({f.rsplit("/", 1)[0] for f in files}):
            fs, p = _fs(spark, parent)
            for st in fs.listStatus(p):
                stats[_local_form(st.getPath().toString())] = (st.getLen(), st.getModificationTime())
        for f in files:
            size, mtime = stats.get(_local_form(f), (-1, -1))
            h.update(f"{f}|{size}|{mtime}\n".encode())
    return h.hexdigest()[:16]


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` unless a complete copy is already there; read it back.

    Reading back cuts the lineage, so later stages start from stored files.
    """
    spark = df.sparkSession
    for attempt in itertools.count():
        target = path if attempt == 0 else f"{path}.retry{attempt}"
        if exists(spark, f"{target}/{SUCCESS}"):
            return spark.read.schema(df.schema).parquet(target)
        if exists(spark, target):
            continue  # left by an interrupted write; never removed here
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
        return spark.read.schema(df.schema).parquet(target)


def _complete(spark: SparkSession, root: str, prefix: str) -> dict[int, str]:
    """Complete sub-folders ``<prefix><n>`` (or their retries) of ``root``, by number."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return {}
    found: dict[int, str] = {}
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if not name.startswith(prefix):
            continue
        num = name[len(prefix):].split(".retry")[0]
        if num.isdigit() and fs.exists(st.getPath().suffix("/" + SUCCESS)):
            found.setdefault(int(num), st.getPath().toString())
    return found


def write_batch(df: DataFrame, root: str, number: int, prefix: str = "batch=") -> None:
    """Write one numbered batch under ``root`` unless it is already complete there."""
    spark = df.sparkSession
    if number in _complete(spark, root, prefix):
        return
    write_once(df, f"{root}/{prefix}{number}")


def batch_numbers(spark: SparkSession, root: str, prefix: str = "batch=") -> list[int]:
    return sorted(_complete(spark, root, prefix))


def read_batches(spark: SparkSession, root: str, schema=None, prefix: str = "batch=",
                 numbers: list[int] | None = None) -> DataFrame:
    """Union of the complete numbered batches under ``root`` (all, or the given ones)."""
    found = _complete(spark, root, prefix)
    paths = [found[n] for n in sorted(found) if numbers is None or n in numbers]
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no complete batches under {root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths)
