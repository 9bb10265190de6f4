"""Current tables materialised once per input, shared by every report and check.

Reports read the current tables the ingest writes. ``Warehouse`` computes each
table from the landed inputs on first use, writes it to the shared folder under
a name derived from the input files and the library version, and reads it back,
so later consumers start from stored columns instead of re-parsing JSON, and a
re-run over unchanged input reuses what is stored.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import pathlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators import runlog
from ..sources import tables
from . import ingest


def library_version() -> str:
    """Digest of the library's own source, so stored results follow code changes."""
    h = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parent.parent
    for p in sorted(root.rglob("*.py")):
        h.update(p.relative_to(root).as_posix().encode())
        h.update(p.read_bytes())
    return h.hexdigest()[:12]


def default_as_of(spark: SparkSession, folder: str):
    """The evaluation instant when none is given: the newest landing or run event.

    Reports that read the clock then give the same answer on every re-run.
    """
    pages = tables.landed_pages(spark, folder).agg(F.max("fetched_at").alias("t"))
    events = tables.run_events(spark, folder).agg(F.max("event_time").alias("t"))
    newest = pages.unionByName(events).agg(F.unix_micros(F.max("t")).alias("t")).first()["t"]
    if newest is None:
        return None
    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=newest)


class Warehouse:
    """Current tables derived from the landed pages and run events of one folder."""

    def __init__(self, spark: SparkSession, folder: str, materialize: bool = True):
        self.spark = spark
        self.folder = folder
        self.materialize = materialize
        self._cache: dict[str, DataFrame] = {}
        self._root = None

    @property
    def pages(self) -> DataFrame:
        return tables.landed_pages(self.spark, self.folder)

    @property
    def events(self) -> DataFrame:
        return tables.run_events(self.spark, self.folder)

    def root(self) -> str:
        if self._root is None:
            tag = storage.input_digest(self.pages, self.events, extra=library_version())
            self._root = f"{storage.shared_root(self.spark)}/current/{tag}"
        return self._root

    def _compute(self, name: str) -> DataFrame:
        if name == "ingestion_log":
            return runlog.fold(self.events)
        builders = {
            "series": ingest.current_series,
            "markets": ingest.current_markets,
            "trades": ingest.current_trades,
            "categories_tags": ingest.current_tags,
            "sports_filters": ingest.current_sports,
        }
        return builders[name](self.pages)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self._compute(name)
            if self.materialize:
                df = storage.write_once(df, f"{self.root()}/{name}").select(*df.columns)
            self._cache[name] = df
        return self._cache[name]

    def tables(self, names) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in names}
