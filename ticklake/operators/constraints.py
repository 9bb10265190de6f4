"""Row-level constraints of the current tables.

Each record gets the sorted list of rules it breaks; it is accepted exactly
when the list is empty. Rejected records are quarantined with their reasons
and raw JSON instead of failing the feed.

Rules:

* ``missing_key``      the key (ticker, or trade_id for trades) is absent or null.
* ``missing_required`` series title is JSON null; trade ticker or created_time
                       absent or null.
* ``bad_number``       a money, quantity or fee_multiplier value that is present,
                       not null, not ``""`` and not a number within its precision.
* ``bad_time``         a time that is present, not null and not ISO-8601.
* ``bad_boolean``      can_close_early neither boolean nor null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import casts as C
from ..functions import variant as V

RULES = ("bad_boolean", "bad_number", "bad_time", "missing_key", "missing_required")


def _any(conds) -> Column:
    conds = list(conds)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def violations(rec: Column, entity: str) -> Column:
    """Sorted array of broken rule names for one record of ``entity``."""
    fields = S.ENTITY_FIELDS[entity]
    key = S.ENTITY_KEY[entity]
    numbers = [C.decimal_violation(rec, f.name, S.DECIMAL_KINDS[f.kind])
               for f in fields if f.kind in S.DECIMAL_KINDS]
    numbers += [C.int_violation(rec, f.name) for f in fields if f.kind == "int"]
    times = [C.time_violation(rec, f.name) for f in fields if f.kind == "time"]
    booleans = [C.boolean_violation(rec, f.name) for f in fields if f.kind == "boolean"]
    if entity == "series":
        required = [V.is_null(rec, "title")]
    elif entity == "trades":
        required = [V.missing(rec, "ticker"), V.missing(rec, "created_time")]
    else:
        required = []
    rule = {
        "bad_boolean": _any(booleans),
        "bad_number": _any(numbers),
        "bad_time": _any(times),
        "missing_key": V.missing(rec, key),
        "missing_required": _any(required),
    }
    return F.array_compact(F.array(*[F.when(rule[r], F.lit(r)) for r in RULES]))


def check_records(records: DataFrame, entity: str, rec: str = "rec") -> DataFrame:
    """Adds ``reasons`` (sorted rule names) and ``accepted`` to each record."""
    return records.withColumn("reasons", violations(F.col(rec), entity)).withColumn(
        "accepted", F.size("reasons") == 0
    )


def accepted(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("accepted")).drop("reasons", "accepted")


def rejected(checked: DataFrame, rec: str = "rec") -> DataFrame:
    """Quarantine rows: the record's position, its reasons and the raw JSON."""
    return checked.filter(~F.col("accepted")).select(
        *[c for c in checked.columns if c not in (rec, "accepted")],
        F.to_json(F.col(rec)).alias("record"),
    )
