"""Field declarations for every feed entity.

One declaration per entity drives the three shapes a record can take:

* the *current* table (exact decimals, keyed, merged),
* the *history* table (doubles, append-only, raw record kept),
* the *decoded message* table (doubles, strict casts, raw message kept).

A field has a name, a kind and, for the current table, an optional default
that applies only when the key is absent from the record (a JSON null stays
NULL).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # text, price, quantity, liquidity, time, boolean, int, tags, json
    default: object = None  # default for an absent key in the current table


# Decimal types of the current tables.
PRICE = T.DecimalType(10, 4)
QUANTITY = T.DecimalType(20, 2)
LIQUIDITY = T.DecimalType(20, 4)
SUM_QUANTITY = T.DecimalType(30, 2)
SUM_LIQUIDITY = T.DecimalType(30, 4)

DECIMAL_KINDS = {"price": PRICE, "quantity": QUANTITY, "liquidity": LIQUIDITY}
NUMBER_KINDS = frozenset(DECIMAL_KINDS)


SERIES_FIELDS = (
    Field("ticker", "text"),
    Field("title", "text", default=""),
    Field("category", "text"),
    Field("frequency", "text"),
    Field("tags", "tags", default=[]),
    Field("fee_type", "text"),
    Field("fee_multiplier", "int", default=1),
    Field("contract_url", "text"),
    Field("settlement_sources", "json", default="[]"),
    Field("last_updated_ts", "time"),
)

MARKET_TEXT = (
    "ticker", "event_ticker", "title", "status", "market_type", "result",
    "yes_sub_title", "no_sub_title", "expiration_value", "strike_type", "rules_primary",
)
MARKET_TIMES = (
    "close_time", "expiration_time", "expected_expiration_time", "open_time",
    "created_time", "updated_time",
)
MARKET_PRICES = (
    "last_price_dollars", "yes_bid_dollars", "yes_ask_dollars", "no_bid_dollars",
    "no_ask_dollars", "notional_value_dollars",
)
MARKET_QUANTITIES = ("volume_fp", "volume_24h_fp", "open_interest_fp")

MARKET_FIELDS = (
    tuple(Field(n, "text") for n in MARKET_TEXT)
    + tuple(Field(n, "time") for n in MARKET_TIMES)
    + tuple(Field(n, "price") for n in MARKET_PRICES)
    + tuple(Field(n, "quantity") for n in MARKET_QUANTITIES)
    + (Field("liquidity_dollars", "liquidity"), Field("can_close_early", "boolean"))
)

TRADE_FIELDS = (
    Field("trade_id", "text"),
    Field("ticker", "text"),
    Field("taker_side", "text"),
    Field("yes_price_dollars", "price"),
    Field("no_price_dollars", "price"),
    Field("count_fp", "quantity"),
    Field("created_time", "time"),
)

ENTITY_FIELDS = {"series": SERIES_FIELDS, "markets": MARKET_FIELDS, "trades": TRADE_FIELDS}
ENTITY_KEY = {"series": "ticker", "markets": "ticker", "trades": "trade_id"}

# Feed names, the JSON collection that holds their records, and topic names.
FEEDS = ("series", "markets", "trades", "tags", "sports")
PAGED_FEEDS = ("markets", "trades")
COLLECTION = {
    "series": "series",
    "markets": "markets",
    "trades": "trades",
    "tags": "tags_by_categories",
    "sports": "filters_by_sports",
}
TOPIC_PREFIX = "feed"


def topic_of(feed: str, prefix: str = TOPIC_PREFIX) -> str:
    return f"{prefix}-{feed}"


def current_type(f: Field) -> T.DataType:
    if f.kind in DECIMAL_KINDS:
        return DECIMAL_KINDS[f.kind]
    return {
        "text": T.StringType(),
        "time": T.TimestampType(),
        "boolean": T.BooleanType(),
        "int": T.IntegerType(),
        "tags": T.ArrayType(T.StringType()),
        "json": T.StringType(),
    }[f.kind]


def history_type(f: Field) -> T.DataType:
    if f.kind in NUMBER_KINDS:
        return T.DoubleType()
    if f.kind in ("tags", "json"):
        return T.StringType()
    return current_type(f)


def current_schema(entity: str) -> T.StructType:
    """Declared schema of a current table, ingested_at included."""
    fields = [T.StructField(f.name, current_type(f)) for f in ENTITY_FIELDS[entity]]
    return T.StructType(fields + [T.StructField("ingested_at", T.TimestampType())])


def history_schema(entity: str) -> T.StructType:
    """Declared schema of a history table: typed fields, ingested_at, record_metadata."""
    fields = [T.StructField(f.name, history_type(f)) for f in ENTITY_FIELDS[entity]]
    return T.StructType(
        fields
        + [
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("record_metadata", T.StringType()),
        ]
    )


TAGS_CURRENT = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
SPORTS_CURRENT = T.StructType(
    [
        T.StructField("filter_id", T.LongType()),
        T.StructField("sport", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("competition", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
RUN_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("records_fetched", T.IntegerType()),
        T.StructField("records_upserted", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
    ]
)

# Landed inputs, as read from storage.
LANDED_PAGES = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)
FEED_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
RUN_EVENTS = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("phase", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_fetched", T.IntegerType()),
        T.StructField("records_upserted", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("duration_ms", T.IntegerType()),
    ]
)

# Run statuses the log schema allows, and market statuses the exchange documents.
RUN_STATUSES = ("running", "success", "error")
KNOWN_MARKET_STATUSES = (
    "active", "closed", "settled", "finalized", "halted",
    "inactive", "canceled", "determined", "unopened", "initialized",
)

# Names of the current tables, as the row-count report and snapshots list them.
CURRENT_TABLE_NAMES = (
    "series", "markets", "trades", "categories_tags", "sports_filters", "ingestion_log",
)
