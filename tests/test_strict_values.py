"""Records with odd values, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from ticklake.functions import casts, clock, variant
from ticklake.plans import reports
from ticklake.sources import tables


def values(spark, texts, f):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(f(F.col("t"))).collect()]


def test_only_numbers_become_doubles(spark):
    assert values(spark, ["1.5", "-2e3", ".5", "1d", "0.5f", "NaN", "Infinity", "1e400", "-1e400", "", None], casts.as_double) == [1.5, -2000.0, 0.5] + [None] * 8


def test_only_iso_times_become_instants(spark):
    good = ["2024-05-01T10:00:00Z", "2024-05-01T12:00:00+02:00", "2024-05-01T10:00:00.000000Z"]
    bad = ["12:30:00", "2024", "2024-5-1 1:2:3", "2024-05-01T10:00:00 America/New_York", "", None]
    times = values(spark, good + bad, lambda t: F.unix_seconds(casts.as_time(t)))
    assert times == [1714557600] * 3 + [None] * 6


def test_times_without_an_offset_are_utc(spark):
    texts = ["2024-05-01T12:00:00", "2024-05-01 12:00", "2024-05-01", "2024-05-01T12:00:00.5-04:00", "2024-05-01T12:00-04:00"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert values(spark, texts, lambda t: F.unix_seconds(casts.as_time(t))) == [1714564800, 1714564800, 1714521600, 1714579200, 1714579200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_repeated_key_is_kept_and_trailing_text_is_not(spark, data_dir):
    tables.landed_pages(spark, f"{data_dir}/sf0.001")  # readers set the session up
    texts = ['{"a": 1, "a": 2}', '{"a": 1} junk', '{"a": 1', ' [1] \n', "7", '{"a": 1} {"b": 1}', '{"a": 1} x}', '{"a": 1}, "b": {}', "", None]
    assert values(spark, texts, lambda t: F.to_json(variant.parse(t))) == ['{"a":2}', None, None, "[1]", "7"] + [None] * 5


def test_means_and_days_hold_in_any_session_zone(spark):
    rows = [("yes", "0.1000", 1), ("yes", "0.1000", 1), ("yes", "0.2000", 1)]
    trades = spark.createDataFrame(rows, "taker_side string, price string, n int").select(
        "taker_side", F.col("price").cast("decimal(10,4)").alias("yes_price_dollars"), F.col("n").cast("decimal(10,2)").alias("count_fp"),
        F.lit("2024-05-01T01:00:00Z").cast("timestamp").alias("created_time"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        today = reports.trades_today(trades, dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)).first()
        text = trades.select(clock.to_second(F.col("created_time"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert today.trade_count == 3 and abs(today.avg_yes_price - 0.4 / 3) < 1e-12
    assert text == "2024-05-01 01:00:00"
    assert str(reports.taker_side_volume(trades).first().avg_yes_price) == "0.1333"
