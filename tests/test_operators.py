"""Ranking, de-duplication, validation, charts and store rules against brute force."""

import datetime as dt
import random

from pyspark.sql import Row
from pyspark.sql import functions as F

from kandela.operators.charts import daily_buckets, minute_buckets, series
from kandela.operators.dedup import dedup_first_delivery
from kandela.operators.orders import taker_orders
from kandela.operators.ranking import earliest, rank_rows
from kandela.operators.spikes import price_spikes
from kandela.operators.store_ops import compact_latest, invalid_docs
from kandela.operators.validate import with_reason
from kandela.schema import STORE_COLUMNS, TRADES_TABLE_SCHEMA
from kandela.sources.store import opened_near


def _trades(spark, rows):
    return spark.createDataFrame(
        [Row(trade_id=i, symbol=s, price=1.0, quantity=1.0, base_quantity=1.0, time_ms=t,
             is_buyer_maker=True, is_best_match=True, batch_no=b) for (i, s, t, b) in rows],
        TRADES_TABLE_SCHEMA,
    )


def test_earliest_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(rng.choice([None, *range(40)]), "X", rng.choice([None, *range(0, 200000, 997)]), 0) for _ in range(300)]
    df = _trades(spark, rows).repartition(5)
    for n in (1, 17, 150, 1000):
        got = earliest(df, n).collect()
        assert len(got) == min(n, len(rows))
        assert sorted(r["rank"] for r in got) == list(range(1, len(got) + 1))

        def key(r):
            t, i = r["time_ms"], r["trade_id"]
            return (t is None, t or 0, i is None, i or 0)

        ordered = sorted(got, key=lambda r: r["rank"])
        assert [key(r) for r in ordered] == sorted(key(r) for r in ordered)
        expected = sorted((key(dict(time_ms=t, trade_id=i)) for (i, _, t, _) in rows))[: len(got)]
        assert sorted(key(r) for r in got) == expected


def test_dedup_keeps_first_delivery_and_null_ids(spark):
    rows = [(1, "A", 10, 5), (1, "A", 10, 3), (1, "A", 10, 3), (1, "a", 10, 9), (None, "A", 1, 1), (None, "A", 1, 1)]
    out = dedup_first_delivery(_trades(spark, rows)).collect()
    assert len(out) == 4
    assert [r.batch_no for r in out if r.trade_id == 1 and r.symbol == "A"] == [3]
    assert sum(1 for r in out if r.trade_id is None) == 2


def test_validation_first_rule(spark):
    df = spark.createDataFrame(
        [(None, None, None), (1, None, 1.0), (1, 5, None), (1, 5, float("nan")), (1, 5, -1.0), (1, 5, 2.0)],
        "trade_id bigint, time_ms bigint, price double",
    ).withColumn("quantity", F.when(F.col("price") == 2.0, F.lit(0.0)).otherwise(F.lit(1.0)))
    reasons = [r.reason for r in with_reason(df).collect()]
    assert reasons == ["null_id", "null_time", "null_price", "bad_price", "bad_price", "bad_quantity"]


def _docs(spark, rows):
    schema = ", ".join(
        f"{c} {t}" for c, t in zip(
            STORE_COLUMNS,
            ["string", "string", "bigint", "string", "timestamp", "timestamp", "double", "double", "double",
             "double", "double", "bigint", "timestamp", "timestamp", "bigint"],
        )
    )
    return spark.createDataFrame(rows, schema)


M0 = dt.datetime(2023, 5, 1, 0, 0)


def _doc(o, h, lo, c, ot, ct, batch=None, index="i", start=M0, trades=1):
    return ("%s" % index, None, batch, "X", start, start + dt.timedelta(minutes=1), o, h, lo, c, 1.0, trades, ot, ct, None)


def test_chart_rules_extreme_and_ordered(spark):
    s = dt.timedelta(seconds=1)
    # Two revisions of 00:00 and two of 00:03, as a revision log holds them.
    rows = [
        _doc(100.0, 105.0, 100.0, 102.0, M0, M0 + 59 * s, 0),
        _doc(100.0, 105.0, 95.0, 102.0, M0, M0 + 59 * s, 1),
        _doc(101.0, 101.0, 101.0, 101.0, M0 + 190 * s, M0 + 190 * s, 1, start=M0 + dt.timedelta(minutes=3)),
        _doc(101.0, 104.0, 101.0, 104.0, M0 + 190 * s, M0 + 200 * s, 2, start=M0 + dt.timedelta(minutes=3)),
    ]
    docs = _docs(spark, rows)
    ext = {r.bucket: r for r in minute_buckets(docs, "extreme").collect()}
    b3 = ext[M0 + dt.timedelta(minutes=3)]
    assert (b3.documents, b3.open, b3.close) == (2, 101.0, 101.0)
    marks = {r.bucket: r.direction for r in series(minute_buckets(docs, "extreme")).collect()}
    assert marks[M0] == "up" and marks[M0 + dt.timedelta(minutes=3)] == "down"
    ordered = {r.bucket: r for r in minute_buckets(docs, "ordered").collect()}
    assert ordered[M0 + dt.timedelta(minutes=3)].close == 104.0
    day = daily_buckets(docs).collect()[0]
    assert (day.open, day.close, day.direction, day.documents) == (100.0, 104.0, "up", 4)


def test_compaction_picks_latest_revision(spark):
    rows = [_doc(1.0, 1.0, 1.0, 1.0, M0, M0, b, trades=t) for b, t in [(None, 9), (2, 1), (2, 3), (1, 5)]]
    out = compact_latest(_docs(spark, rows)).collect()
    assert len(out) == 1 and out[0].batch_id == 2 and out[0].trades == 3


def test_invalid_doc_rules(spark):
    late = M0 + dt.timedelta(minutes=5)
    rows = [
        _doc(1.0, 2.0, 0.5, 1.5, M0, M0),
        _doc(3.0, 2.0, 0.5, 1.5, None, M0),
        _doc(1.0, None, 0.5, 1.5, late, M0),
    ]
    out = [r.reasons for r in invalid_docs(_docs(spark, rows)).collect()]
    assert sorted(out) == sorted([["bad_open_time", "bad_range"], ["null_value", "bad_times"]])


def test_calendar_buckets_units_and_min_count(spark):
    from kandela.operators.charts import calendar_buckets

    s = dt.timedelta(seconds=1)
    rows = [
        _doc(1.0, 2.0, 0.5, 1.5, M0 + 10 * s, M0 + 20 * s),
        _doc(1.2, 2.5, 0.4, 1.1, M0 + 70 * s, M0 + 80 * s, start=M0 + dt.timedelta(minutes=1)),
    ]
    docs = _docs(spark, rows)
    assert calendar_buckets(docs, "minute").count() == 2
    hour = calendar_buckets(docs, "hour").collect()
    assert len(hour) == 1 and hour[0].documents == 2 and hour[0].high == 2.5
    assert calendar_buckets(docs, "minute", min_count=2).count() == 0
    month = calendar_buckets(docs, "month", tz="Europe/Warsaw").collect()[0]
    assert month.bucket == dt.datetime(2023, 4, 30, 22, 0)


def test_csv_file_reader_and_dated_sink(spark, tmp_path):
    from kandela.sinks.tables import read_replaced, write_trades
    from kandela.sources.csv_lines import read_trade_csv_files

    f = tmp_path / "AADUSDQ-trades-2023-10.csv"
    f.write_text("1,100.0,1.0,100.0,1682899200100,True,True\n2, 101.5 ,2,,1682985600000,false,true\n")
    df = read_trade_csv_files(spark, str(f))
    rows = sorted(df.collect())
    assert rows[1].price == 101.5 and rows[1].base_quantity is None
    out = str(tmp_path / "trades")
    write_trades(df, out)
    back = read_replaced(spark, out)
    assert sorted(r.trade_date for r in back.collect()) == [dt.date(2023, 5, 1), dt.date(2023, 5, 2)]
    plan = back.where("trade_date = DATE'2023-05-02'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "trade_date" in plan


def test_chart_data_filters_then_buckets(spark):
    from kandela.operators.charts import chart_data

    s = dt.timedelta(seconds=1)
    rows = [
        _doc(1.0, 2.0, 0.5, 1.5, M0 + 10 * s, M0 + 20 * s, trades=3),
        _doc(1.2, 2.5, 0.4, 1.1, M0 + 70 * s, M0 + 80 * s, start=M0 + dt.timedelta(minutes=1), trades=1),
    ]
    out = chart_data(_docs(spark, rows), start=M0, end=M0 + dt.timedelta(hours=1),
                     predicate=F.col("trades") >= 2).collect()
    assert [(r.bucket, r.direction, r.body_low, r.body_high) for r in out] == [(M0, "up", 1.0, 1.5)]


def test_tied_rows_spread_over_ranking_tasks(spark):
    tied = spark.range(20_000).select(F.lit(5).cast("long").alias("time_ms"), F.lit(1).cast("long").alias("trade_id"))
    ranked = rank_rows(tied, [F.col("time_ms"), F.col("trade_id")], partitions=4)
    assert ranked.columns == ["time_ms", "trade_id", "rank"]
    assert ranked.groupBy(F.spark_partition_id()).count().count() == 4
    assert sorted(r.rank for r in ranked.collect()) == list(range(1, 20_001))


def test_earliest_with_times_in_any_unit(spark):
    times = [-(2**63), -(2**63) + 1, 2**63 - 1, 0, None, *(1_698_000_000_000_000 + 7_919_000_003 * i for i in range(500))]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "time_ms long, trade_id long")
    in_order = sorted((t, i) for i, t in enumerate(times) if t is not None)
    for n in (1, 3, 250, 503):
        assert [(r.time_ms, r.trade_id) for r in earliest(rows, n).orderBy("rank").collect()] == in_order[:n]


def test_open_time_filter_keeps_every_offset(spark):
    start, end = dt.datetime(2023, 10, 28, tzinfo=dt.timezone.utc), dt.datetime(2023, 10, 31, tzinfo=dt.timezone.utc)
    inside = ["2023-10-27T06:00:00.000-1800", "2023-10-28T00:00:00Z", "2023-10-31T17:59:59.999+1800"]
    outside = ["2023-10-26T23:59:59Z", "2023-11-02T00:00:00Z", None]
    docs = spark.createDataFrame([(t,) for t in inside + outside], "open_time string")
    assert [r.open_time for r in opened_near(docs, start, end).collect()] == inside


def test_price_spikes_bounds(spark):
    prices = [10.0, 10.0, 10.0, 20.0, 20.1, 5.0, 4.9, float("inf"), float("nan"), 0.0, None]
    rows = spark.createDataFrame([(i, "A", p, 60_001) for i, p in enumerate(prices)], "trade_id long, symbol string, price double, time_ms long")
    found = price_spikes(rows).orderBy("price").collect()
    assert [(r.price, r.median_price) for r in found] == [(4.9, 10.0), (20.1, 10.0)]


def test_taker_orders_count_redelivered_fills_once(spark):
    fills = [(1, "A", 10.0, 1.0, 5, True, 0), (1, "A", 10.0, 1.0, 5, True, 3), (2, "A", 13.0, 2.0, 5, True, 0), (3, "A", 9.0, 1.0, 5, False, 0),
             (4, "A", 9.0, 0.0, 5, False, 0), (5, "A", 9.0, 1.0, None, False, 0), (None, "B", 9.0, 1.0, 5, False, 0)]
    rows = spark.createDataFrame(fills, "trade_id long, symbol string, price double, quantity double, time_ms long, is_buyer_maker boolean, batch_no int")
    found = {(r.symbol, r.side): (r.fills, r.avg_price, r.first_trade_id, r.last_trade_id) for r in taker_orders(rows).collect()}
    assert found == {("A", "sell"): (2, 12.0, 1, 2), ("A", "buy"): (1, 9.0, 3, 3), ("B", "buy"): (1, 9.0, None, None)}
