"""Store and topic writers on small frames built here."""

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kandela.operators.messages import encode, records_as_trades
from kandela.plans.trades import ingest_csv_lines
from kandela.sinks.store import CandleStore
from kandela.sinks.tables import read_replaced, replace_table
from kandela.sinks.topic import Topic
from kandela.sinks.versions import FolderList
from kandela.sources.store import read_store
from kandela.workspace import run_dir


def _docs(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id string, symbol string, window_start timestamp, open double, trades bigint, open_time string"
    )


M0 = dt.datetime(2023, 5, 1)


def test_store_segments_upsert_and_compact(spark):
    store = CandleStore(run_dir(spark, "store-test"))
    store.write(_docs(spark, [("a", "X", M0, 1.0, 1, "2023-05-01T00:00:05Z"),
                                      ("b", "X", M0, 2.0, 1, "2023-05-01T00:00:07Z")]), "idx")
    store.write(_docs(spark, [("a", "X", M0, 3.0, 2, "2023-05-01T00:00:05Z")]), "idx")
    # The latest write counts, also that of a retry.
    store.write(_docs(spark, [("a", "X", M0, 4.0, 3, "2023-05-01T00:00:05Z")]), "idx")
    current = {r.doc_id: r.open for r in store.read(spark, "idx").collect()}
    assert current == {"a": 4.0, "b": 2.0}
    store.compact(spark, "idx")
    assert {r.doc_id: r.open for r in store.read(spark, "idx").collect()} == current
    assert store.read_log(spark, "idx").count() == 2


def test_compaction_keeps_writes_that_come_meanwhile(spark, monkeypatch):
    store, other = (CandleStore(root) for root in [run_dir(spark, "store-test")] * 2)
    for price in (1.0, 2.0):
        store.write(_docs(spark, [("a", "X", M0, price, 1, None), (f"b{price}", "X", M0, price, 1, None)]), "idx")
    write_segment = CandleStore._write_segment

    def slow(self, docs, index, number):
        monkeypatch.setattr(CandleStore, "_write_segment", write_segment)
        name = write_segment(self, docs, index, number)
        other.write(_docs(spark, [("a", "X", M0, 3.0, 1, None)]), "idx")
        return name

    monkeypatch.setattr(CandleStore, "_write_segment", slow)
    store.compact(spark, "idx")
    assert {r.doc_id: r.open for r in other.read(spark, "idx").collect()} == {"a": 3.0, "b1.0": 1.0, "b2.0": 2.0}


def test_a_failed_compaction_or_write_changes_nothing(spark, monkeypatch):
    store = CandleStore(run_dir(spark, "store-test"))
    for price in (1.0, 2.0):
        store.write(_docs(spark, [("a", "X", M0, price, 1, None)]), "idx")

    def cut_off(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(FolderList, "change", cut_off)
    for attempt in (lambda: store.compact(spark, "idx"), lambda: store.write(_docs(spark, [("a", "X", M0, 9.0, 1, None)]), "idx")):
        with pytest.raises(RuntimeError):
            attempt()
    assert [r.open for r in store.read(spark, "idx").collect()] == [2.0]


def test_reading_a_day_opens_only_its_folders(spark):
    store = CandleStore(run_dir(spark, "store-test"))
    for price in (1.0, 2.0):
        store.write(_docs(spark, [(f"d{n}", "X", M0 + dt.timedelta(days=n), price, 1, None) for n in range(5)] + [("odd", "X", None, price, 1, None)]), "idx")
    day = store.read(spark, "idx", [dt.date(2023, 5, 3)])
    assert [(r.doc_id, r.open) for r in day.collect()] == [("d2", 2.0)]
    assert "PartitionFilters: [isnotnull(window_day" in day._jdf.queryExecution().executedPlan().toString() or len(day.inputFiles()) == 2
    assert store.read(spark, "idx").count() == 6


def test_a_table_is_replaced_in_one_step(spark, monkeypatch):
    path = f"{run_dir(spark, 'table-test')}/trades"
    replace_table(spark.range(3), path)
    replace_table(read_replaced(spark, path).where("id > 0"), path)
    assert read_replaced(spark, path).count() == 2

    def cut_off(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(FolderList, "change", cut_off)
    with pytest.raises(RuntimeError):
        replace_table(spark.range(9), path)
    assert read_replaced(spark, path).count() == 2


def test_ingest_again_replaces_the_trades(spark):
    path = f"{run_dir(spark, 'table-test')}/ingested"
    for count in (3, 2):
        lines = spark.createDataFrame([("f", n, f"{n},1,1,1,5,true,true") for n in range(count)] + [("f", 9, "junk")], "file_name string, line_no long, line string")
        trades, quarantine = ingest_csv_lines(lines, path)
        assert (trades.count(), quarantine.count()) == (count, 1)


def test_read_store_combines_indices_by_name(spark):
    root = run_dir(spark, "multi-index")
    window = F.struct(F.lit(M0).cast("timestamp").alias("start"), F.lit(M0 + dt.timedelta(minutes=1)).cast("timestamp").alias("end"))
    base = spark.createDataFrame([("X", 1.0, "2023-05-01T00:00:05.000+0000")], "symbol string, open double, open_time string")
    base.withColumn("window", window).withColumn("idx", F.lit(7).cast("bigint")).write.parquet(f"{root}/backfill")
    base.withColumn("window", window).withColumn("batch_id", F.lit(3).cast("bigint")).write.parquet(f"{root}/live")
    out = {r.index_name: r for r in read_store(spark, {"backfill": f"{root}/backfill", "live": f"{root}/live"}).collect()}
    assert out["backfill"].first_trade_id == 7 and out["backfill"].batch_id is None
    assert out["live"].batch_id == 3 and out["live"].first_trade_id is None
    assert out["live"].open_ts == dt.datetime(2023, 5, 1, 0, 0, 5) and out["live"].window_start == M0


def test_topic_writes_keep_all_partitions_open(spark, monkeypatch):
    # With fewer open files than partitions, each task would sort all its records first.
    setting, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    before, write = spark.conf.get(setting), DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: (seen.append(int(spark.conf.get(setting))), write(self, *a, **b))[1])
    records = spark.createDataFrame([(f"K{i}", f"{i}") for i in range(40)], "key string, value string")
    topic = Topic("t", path=os.path.join(run_dir(spark, "open-test"), "topic"), partitions=4)
    topic.write_batch(records)
    topic.write_batch_once(records, 0)
    assert seen == [4, 4] and spark.conf.get(setting) == before


def test_topic_batch_retry_replaces_its_records(spark):
    trades = spark.createDataFrame(
        [(1, "A", 1.0, 1.0, None, 5, True, True), (2, "B", 2.0, 1.0, None, 6, None, True)],
        "trade_id bigint, symbol string, price double, quantity double, base_quantity double, time_ms bigint, "
        "is_buyer_maker boolean, is_best_match boolean",
    )
    topic = Topic("t", path=os.path.join(run_dir(spark, "topic-test"), "topic"), partitions=4)
    topic.write_batch_once(encode(trades), 0)
    topic.write_batch_once(encode(trades), 0)
    back = records_as_trades(topic.read_batch(spark)).collect()
    assert sorted((r.key_text, r.trade_id) for r in back) == [("A", 1), ("B", 2)]
    parts = topic.read_batch(spark).groupBy("key").agg(F.count_distinct("partition_id").alias("p")).collect()
    assert all(r.p == 1 for r in parts)
