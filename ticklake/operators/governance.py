"""Role-based column masking.

A caller holds a set of roles. The first matching tier wins: admin
(ACCOUNTADMIN or DATA_ADMIN), then analyst (ANALYST), else public. Policies are
typed masking expressions; a table tag binds a policy to every column of its
type, and a column's own policy overrides the tag. The tier is resolved when
the plan is built, so a governed read is one projection directly above the
scan and every later filter or aggregate sees masked values only.

Masks are a projection, not a security boundary: anyone who can read the files
sees everything. ``record_metadata`` holds the raw values, so it is NULL for
every tier but admin.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN_ROLES = ("ACCOUNTADMIN", "DATA_ADMIN")
ANALYST_ROLES = ("ANALYST",)
RESTRICTED = "***RESTRICTED***"


def tier(roles) -> str:
    roles = set(roles or ())
    if roles & set(ADMIN_ROLES):
        return "admin"
    if roles & set(ANALYST_ROLES):
        return "analyst"
    return "public"


def price_mask(c: Column, t: str) -> Column:
    """Admin raw; analyst rounded half up to one decimal; others NULL."""
    if t == "admin":
        return c
    if t == "analyst":
        return F.round(c, 1)
    return F.lit(None).cast("double")


def volume_mask(c: Column, t: str) -> Column:
    """Admin and analyst raw; others 0, even for NULL."""
    return c if t in ("admin", "analyst") else F.lit(0.0)


def ticker_mask(c: Column, t: str) -> Column:
    """Admin and analyst raw; others a fixed marker."""
    return c if t in ("admin", "analyst") else F.lit(RESTRICTED)


def trade_id_mask(c: Column, t: str) -> Column:
    """Admin raw; everyone else, analysts included, the SHA-256 hex digest."""
    return c if t == "admin" else F.sha2(c, 256)


def raw_record_mask(c: Column, t: str) -> Column:
    return c if t == "admin" else F.lit(None).cast("string")


POLICIES = {
    "price_mask": price_mask,
    "volume_mask": volume_mask,
    "ticker_mask": ticker_mask,
    "trade_id_mask": trade_id_mask,
    "raw_record_mask": raw_record_mask,
}


@dataclass(frozen=True)
class Binding:
    column: str
    policy: str
    source: str  # "tag" or "column"
    listed: bool = True  # shown among policy references


MARKET_PRICE_COLUMNS = (
    "last_price_dollars", "yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars",
    "no_ask_dollars", "liquidity_dollars", "notional_value_dollars",
)
MARKET_VOLUME_COLUMNS = ("volume_fp", "volume_24h_fp", "open_interest_fp")
TRADE_PRICE_COLUMNS = ("yes_price_dollars", "no_price_dollars", "count_fp")

# Tag market_data carries price_mask to the numeric columns of both tables; the
# volume columns carry volume_mask of their own; tag pii_data carries trade_id_mask.
BINDINGS = {
    "market_history": tuple(Binding(c, "price_mask", "tag") for c in MARKET_PRICE_COLUMNS)
    + tuple(Binding(c, "volume_mask", "column") for c in MARKET_VOLUME_COLUMNS)
    + (Binding("record_metadata", "raw_record_mask", "column", listed=False),),
    "trade_history": tuple(Binding(c, "price_mask", "tag") for c in TRADE_PRICE_COLUMNS)
    + (Binding("trade_id", "trade_id_mask", "tag"),
       Binding("record_metadata", "raw_record_mask", "column", listed=False)),
}
OPTIONAL_BINDINGS = {"market_history": (Binding("ticker", "ticker_mask", "column"),)}


def bindings(table: str, attach_ticker: bool = False) -> tuple[Binding, ...]:
    extra = OPTIONAL_BINDINGS.get(table, ()) if attach_ticker else ()
    return BINDINGS[table] + extra


def governed(df: DataFrame, table: str, roles, attach_ticker: bool = False) -> DataFrame:
    """The table as a caller with ``roles`` may see it, column order unchanged."""
    t = tier(roles)
    bound = {b.column: b.policy for b in bindings(table, attach_ticker)}
    return df.select(
        *[
            POLICIES[bound[c]](F.col(c), t).alias(c) if c in bound else F.col(c)
            for c in df.columns
        ]
    )


def policy_references(frames: dict[str, DataFrame], attach_ticker: bool = False) -> DataFrame:
    """The policy in force on each governed column of the given tables.

    Only columns the table actually has are listed; the helper column policy on
    ``record_metadata`` is internal and not listed.
    """
    spark = next(iter(frames.values())).sparkSession
    rows = [
        (table, b.column, b.policy, b.source)
        for table, df in frames.items()
        for b in bindings(table, attach_ticker)
        if b.listed and b.column in df.columns
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, policy string, source string")
