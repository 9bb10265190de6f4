"""Data-quality checks over the current, history and run-log tables.

Every check returns rows of ``(check, table_name, status, observed, detail)``
with status PASS, WARN, FAIL or SKIP; none collects rows to the driver.

Row-level checks read one statistics row per table (:func:`table_stats`), the
same aggregate whichever check asks for it. A suite that unions several checks
therefore holds identical aggregate plans, which Spark executes once through a
reused exchange: each table is scanned once for all its row-level checks, and
once more, grouped by key, for the uniqueness check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions import clock

PASS, WARN, FAIL, SKIP = "PASS", "WARN", "FAIL", "SKIP"
CHECK_COLUMNS = ["check", "table_name", "status", "observed", "detail"]


def _row(df: DataFrame, check: str, table: str | None, status: Column, observed: Column,
         detail: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"),
        F.lit(table).cast("string").alias("table_name"),
        status.alias("status"),
        observed.cast("bigint").alias("observed"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


def _rows(df: DataFrame, rows) -> DataFrame:
    """Several check rows from one statistics row, as one projection.

    ``rows`` holds ``(check, table, status, observed, detail)`` tuples of columns
    or plain values.
    """
    def lit(v, t):
        return (v if isinstance(v, Column) else F.lit(v)).cast(t)

    structs = [
        F.struct(
            lit(c, "string").alias("check"), lit(t, "string").alias("table_name"), lit(st, "string").alias("status"),
            lit(o, "bigint").alias("observed"), lit(d, "string").alias("detail"),
        )
        for c, t, st, o, d in rows
    ]
    return df.select(F.inline(F.array(*structs)))


def _union(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _verdict(bad: Column, when_bad: str) -> Column:
    return F.when(bad, F.lit(when_bad)).otherwise(F.lit(PASS))


UNKNOWN_STATUS = "_unknown_status"
PARITY_TOLERANCE = "0.01"


def _null_name(c: str) -> str:
    return f"_null_{c}"


def table_stats(df: DataFrame) -> DataFrame:
    """One row of every measure the row-level checks use, for whichever of them
    apply to the table's columns: row count, NULL count per column, newest
    ingest, negative and off-parity prices, and unknown market statuses."""
    cols = set(df.columns)
    measures = [F.count(F.lit(1)).alias("rows")]
    measures += [F.count_if(F.col(c).isNull()).alias(_null_name(c)) for c in df.columns]
    if "ingested_at" in cols:
        measures.append(F.max("ingested_at").alias("last_ingest"))
    if "last_price_dollars" in cols:
        measures.append(F.count_if(F.col("last_price_dollars") < 0).alias("neg_last_price"))
    if {"yes_price_dollars", "no_price_dollars"} <= cols:
        yes = F.col("yes_price_dollars").cast(S.PRICE)
        no = F.col("no_price_dollars").cast(S.PRICE)
        measures.append(F.count_if((yes < 0) | (no < 0)).alias("neg_trade_price"))
        off = F.abs(yes + no - F.lit(1).cast(S.PRICE)) > F.lit(PARITY_TOLERANCE).cast(S.PRICE)
        measures.append(F.count_if(yes.isNotNull() & no.isNotNull() & off).alias("parity_off"))
    if "status" in cols:
        unknown = F.col("status").isNotNull() & ~F.col("status").isin(*S.KNOWN_MARKET_STATUSES)
        measures.append(F.count_if(unknown).alias("unknown_status"))
        measures.append(
            F.array_join(F.sort_array(F.collect_set(F.when(unknown, F.col("status")))), ", ").alias(UNKNOWN_STATUS)
        )
    return df.agg(*measures)


def _contract_specs(name: str, df: DataFrame, schema: T.StructType):
    """Per declared column: (present, type_ok, NULL count column or None, status)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schema.fields:
        present = f.name in actual
        type_ok = present and actual[f.name] == f.dataType
        nulls = F.col(_null_name(f.name)) if present else None
        out.append((f, present, type_ok, nulls, PASS if type_ok else FAIL))
    return out


def check_contract(tables: dict[str, DataFrame], declared: dict[str, T.StructType]) -> DataFrame:
    """Per declared column: present, right type, NULL count. FAIL unless present with
    the declared type; extra columns are ignored."""
    parts = []
    for name, schema in declared.items():
        df = tables[name]
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("declared_type"),
                F.lit(present).alias("present"),
                F.lit(type_ok).alias("type_ok"),
                (nulls if nulls is not None else F.lit(None)).cast("bigint").alias("null_count"),
                F.lit(status).alias("status"),
            )
            for f, present, type_ok, nulls, status in _contract_specs(name, df, schema)
        ]
        parts.append(table_stats(df).select(F.inline(F.array(*rows))))
    return _union(parts)


# Row specs: (check, table, status, observed, detail) over a table_stats row.

def _non_empty_specs(n: str):
    return [("non_empty", n, _verdict(F.col("rows") == 0, FAIL), F.col("rows"), None)]


def _not_null_specs(n: str, cols):
    return [("not_null", n, _verdict(F.col(_null_name(c)) > 0, FAIL), F.col(_null_name(c)), c) for c in cols]


def _non_negative_specs(n: str):
    if n == "markets":
        c, detail = F.col("neg_last_price"), "last_price_dollars"
    else:
        c, detail = F.col("neg_trade_price"), "yes_price_dollars, no_price_dollars"
    return [("non_negative", n, _verdict(c > 0, FAIL), c, detail)]


def _parity_specs(n: str = "trades"):
    c = F.col("parity_off")
    return [("price_parity", n, _verdict(c > 0, WARN), c, f"abs(yes + no - 1) > {PARITY_TOLERANCE}")]


def _status_specs(n: str = "markets"):
    c = F.col("unknown_status")
    return [("status_domain", n, _verdict(c > 0, WARN), c, F.when(c > 0, F.col(UNKNOWN_STATUS)))]


def _freshness_specs(n: str, as_of, max_age_hours: float, skip_empty: bool = False):
    fresh = F.col("last_ingest") > clock.hours_before(as_of, max_age_hours)
    status = F.when(fresh, F.lit(PASS)).otherwise(F.lit(WARN))
    if skip_empty:
        status = F.when(F.col("rows") == 0, F.lit(SKIP)).otherwise(status)
    return [("freshness", n, status, clock.seconds_since(F.col("last_ingest"), as_of), f"max age {max_age_hours}h")]


def check_non_empty(tables: dict[str, DataFrame], names=("series", "markets", "trades")) -> DataFrame:
    return _union([_rows(table_stats(tables[n]), _non_empty_specs(n)) for n in names])


def check_unique_keys(tables: dict[str, DataFrame],
                      keys=(("series", "ticker"), ("markets", "ticker"), ("trades", "trade_id"))) -> DataFrame:
    """Repeated key values, and whether rows equal distinct non-NULL keys."""
    parts = []
    for n, key in keys:
        per_key = tables[n].groupBy(key).agg(F.count(F.lit(1)).alias("c"))
        agg = per_key.agg(
            F.coalesce(F.sum("c"), F.lit(0)).alias("rows"),
            F.count(key).alias("keys"),
            F.count_if(F.col(key).isNotNull() & (F.col("c") > 1)).alias("repeated"),
        )
        bad = (F.col("rows") != F.col("keys")) | (F.col("repeated") > 0)
        parts.append(_row(agg, "unique_keys", n, _verdict(bad, FAIL), F.col("repeated"), F.lit(key)))
    return _union(parts)


REQUIRED = (("series", ("ticker", "title")), ("trades", ("ticker", "created_time")))


def check_not_null(tables: dict[str, DataFrame], required=REQUIRED) -> DataFrame:
    return _union([_rows(table_stats(tables[n]), _not_null_specs(n, cols)) for n, cols in required])


def check_non_negative(markets: DataFrame, trades: DataFrame) -> DataFrame:
    return _union([
        _rows(table_stats(markets), _non_negative_specs("markets")),
        _rows(table_stats(trades), _non_negative_specs("trades")),
    ])


def check_price_parity(trades: DataFrame) -> DataFrame:
    """Trades whose yes and no prices miss 1.00 by more than a cent, in exact decimals."""
    return _rows(table_stats(trades), _parity_specs())


def check_status_domain(markets: DataFrame) -> DataFrame:
    """Markets whose non-NULL status is outside the documented set, with the values."""
    return _rows(table_stats(markets), _status_specs())


def check_run_health(log: DataFrame, as_of, stale_hours: float = 1, error_hours: float = 24) -> DataFrame:
    agg = log.agg(
        F.count_if(F.col("status") == "success").alias("ok"),
        F.count_if((F.col("status") == "running") & (F.col("started_at") < clock.hours_before(as_of, stale_hours))).alias(
            "stale"
        ),
        F.count_if((F.col("status") == "error") & (F.col("started_at") > clock.hours_before(as_of, error_hours))).alias(
            "errors"
        ),
    )
    return _rows(agg, [  # three verdicts from one pass over the log
        ("any_success", "ingestion_log", _verdict(F.col("ok") == 0, FAIL), F.col("ok"), None),
        ("stale_running", "ingestion_log", _verdict(F.col("stale") > 0, WARN), F.col("stale"), None),
        ("recent_errors", "ingestion_log", _verdict(F.col("errors") > 0, WARN), F.col("errors"), None),
    ])


def check_freshness(tables: dict[str, DataFrame], as_of, max_age_hours: float = 24,
                    names=("trades", "markets"), skip_empty: bool = False) -> DataFrame:
    """PASS when the newest ingested_at is strictly later than as_of minus max_age.

    An empty table warns, or is skipped when ``skip_empty`` (history suites).
    """
    return _union([
        _rows(table_stats(tables[n]), _freshness_specs(n, as_of, max_age_hours, skip_empty)) for n in names
    ])


def current_suite(tables: dict[str, DataFrame], log: DataFrame, as_of, declared: dict[str, T.StructType],
                  max_age_hours: float = 24) -> DataFrame:
    """Every current-table check as verdict rows, reading each table once for all its
    row-level checks (one statistics row), once grouped by key, and the run log once.

    Contract rows carry the column name as detail and the NULL count as observed.
    """
    parts = []
    for n, df in tables.items():
        specs = [
            ("contract", n, status, nulls, f.name)
            for f, _, _, nulls, status in _contract_specs(n, df, declared[n])
        ]
        specs += _non_empty_specs(n)
        specs += _not_null_specs(n, dict(REQUIRED).get(n, ()))
        if n in ("markets", "trades"):
            specs += _non_negative_specs(n) + _freshness_specs(n, as_of, max_age_hours)
        if n == "trades":
            specs += _parity_specs(n)
        if n == "markets":
            specs += _status_specs(n)
        parts.append(_rows(table_stats(df), specs))
    parts.append(check_unique_keys(tables))
    parts.append(check_run_health(log, as_of))
    return _union(parts)


def tally(results: DataFrame, **extra: Column) -> DataFrame:
    """Counts of PASS, WARN and FAIL rows; the suite fails only on failures.

    ``extra`` names further aggregates computed in the same pass over ``results``.
    """
    agg = results.agg(
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == WARN).alias("warned"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
        *[c.alias(n) for n, c in extra.items()],
    )
    return agg.withColumn("suite_status", F.when(F.col("failed") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)))


def history_suite(series_h: DataFrame, markets_h: DataFrame, trades_h: DataFrame, as_of,
                  max_age_hours: float = 24, min_columns=(("series", 10), ("markets", 28), ("trades", 7)),
                  columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Column counts, non-NULL tickers, non-negative prices and freshness over history
    tables, skipping the row checks on empty tables, with a summary row. ``columns`` are those
    that the tables have on disk; a declared read schema would hide missing ones."""
    tabs = {"series": series_h, "markets": markets_h, "trades": trades_h}
    one = series_h.sparkSession.range(1)
    parts = []
    for n, need in min_columns:
        have = len((columns or {}).get(n, tabs[n].columns))
        parts.append(_row(one, "columns", n, F.lit(PASS if have >= need else FAIL), F.lit(have)))
    neg = {
        "markets": F.col("last_price_dollars") < 0,
        "trades": (F.col("yes_price_dollars") < 0) | (F.col("no_price_dollars") < 0),
    }
    for n, df in tabs.items():  # one pass per table for all of its row checks
        measures = [F.count(F.lit(1)).alias("rows"), F.count_if(F.col("ticker").isNull()).alias("null_ticker")]
        if n in neg:
            measures += [F.count_if(neg[n]).alias("negative"), F.max("ingested_at").alias("last")]
        agg = df.agg(*measures)
        empty = F.col("rows") == 0
        specs = [("not_null_ticker", n, F.when(empty, F.lit(SKIP)).otherwise(_verdict(F.col("null_ticker") > 0, FAIL)),
                  F.when(~empty, F.col("null_ticker")), None)]
        if n in neg:
            fresh = F.col("last") > clock.hours_before(as_of, max_age_hours)
            specs += [
                ("non_negative", n, F.when(empty, F.lit(SKIP)).otherwise(_verdict(F.col("negative") > 0, FAIL)),
                 F.when(~empty, F.col("negative")), None),
                ("freshness", n, F.when(empty, F.lit(SKIP)).when(fresh, F.lit(PASS)).otherwise(F.lit(WARN)),
                 F.when(~empty, clock.seconds_since(F.col("last"), as_of)), None),
            ]
        parts.append(_rows(agg, specs))
    rows = _union(parts)
    summary = rows.agg(F.count_if(F.col("status") == FAIL).alias("n")).select(
        F.lit("summary").alias("check"), F.lit(None).cast("string").alias("table_name"),
        F.when(F.col("n") > 0, F.lit(FAIL)).otherwise(F.lit(PASS)).alias("status"),
        F.col("n").cast("bigint").alias("observed"),
    )
    return rows.select("check", "table_name", "status", "observed").unionByName(summary)
