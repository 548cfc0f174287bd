"""CSV lines, JSON records, ISO text and layouts, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kandela.functions.times import iso_text, parse_iso_instant
from kandela.operators.messages import decode, encode, undecodable
from kandela.sources.csv_lines import parse_trade_lines, symbol_from_file_name
from kandela.sources.trades import normalize_trades


def test_csv_lines_valid_and_quarantined(spark):
    lines = [
        ("A-trades-1.csv", 1, "id,price,qty,quote_qty,time,is_buyer_maker,is_best_match\r"),
        ("A-trades-1.csv", 2, "1,100.0,1.0,100.0,1682899200100,True,True\r"),
        ("A-trades-1.csv", 3, " 2 , 1.5e2 ,2, ,1682899230500,false,TRUE"),
        ("A-trades-1.csv", 4, "   "),
        ("A-trades-1.csv", 5, "3,NaN,1,1,1,true,true"),
        ("A-trades-1.csv", 6, "4,1,1,1,1,true"),
        ("A-trades-1.csv", 7, "5,1,1,1,1,true,true,0"),
        ("A-trades-1.csv", 8, "99999999999999999999,1,1,1,1,true,true"),
        ("A-trades-1.csv", 9, "6,1.5d,1,1,1,true,true"),
        ("A-trades-1.csv", 10, "7,1e999,1,1,1,true,true"),
        ("A-trades-1.csv", 11, "8,-,1,1,1,true,true"),
        # Made-up junk line for the test.
        ("A-trades-1.csv", 12, "smörgås ✓ данные"),
        ("A-trades-1.csv", 13, ""),
        ("A-trades-1.csv", 14, "9,1,1,1,1,yes,true"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    good, bad = parse_trade_lines(df)
    got = {r.line_no: r for r in good.collect()}
    assert sorted(got) == [2, 3]
    assert got[2].price == 100.0 and got[2].is_buyer_maker is True
    assert got[3].trade_id == 2 and got[3].price == 150.0 and got[3].base_quantity is None
    assert got[3].is_best_match is True
    assert sorted(r.line_no for r in bad.collect()) == [1, 5, 6, 7, 8, 9, 10, 11, 12, 14]
    assert bad.where("line_no = 1").collect()[0].line.endswith("is_best_match")
    sym = spark.createDataFrame([("AADUSDQ-trades-2023-10.csv",)], "f string").select(symbol_from_file_name(F.col("f")))
    assert sym.collect()[0][0] == "AADUSDQ"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2023-10-23T05:01:07.000+0000", dt.datetime(2023, 10, 23, 5, 1, 7)),
        ("2023-10-23T05:01:07Z", dt.datetime(2023, 10, 23, 5, 1, 7)),
        ("2023-10-23T05:01:07.123Z", dt.datetime(2023, 10, 23, 5, 1, 7, 123000)),
        ("2023-10-23T07:01:07+02:00", dt.datetime(2023, 10, 23, 5, 1, 7)),
        ("2023-10-23T03:31:07.5-0130", dt.datetime(2023, 10, 23, 5, 1, 7, 500000)),
        ("2023-02-30T00:00:00Z", None),
        ("", None),
        ("yesterday", None),
        ("1698000000", None),
        ("2023-10-23T05:01:07", None),
    ],
)
def test_iso_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_iso_instant(F.col("t"))).collect()[0][0] == expected


def test_iso_text_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([(1698037267000,)], "ms bigint")
        text = df.select(iso_text(F.timestamp_millis("ms"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert text == "2023-10-23T05:01:07.000+0000"


def _records(spark, values):
    # Made-up topic records for the test.
    return spark.createDataFrame(
        [(i, b"X-Q", None if v is None else v.encode("utf-8")) for i, v in enumerate(values)],
        "msg_offset bigint, key binary, value binary",
    )


def test_decode_three_layouts_and_junk(spark):
    values = [
        '{"trade_id":1,"price":100.0,"quantity":1.0,"base_quantity":100.0,"time_ms":1682899200100,'
        '"is_buyer_maker":true,"is_best_match":true}',
        '{"ID":1,"PRICE":100.0,"QUANTITY":1.0,"BASE_QUANTITY":100.0,"TIME":1682899200100,'
        '"IS_BUYER_MAKER":true,"IS_BEST_MATCH":true}',
        '{"ID":1,"PRICE":100.0,"QUANTITY":1.0,"BASE QUANTITY":100.0,"TIME":"2023-05-01T00:00:00.000Z",'
        '"IS BUYER MAKER":true,"IS BEST MATCH":true}',
        None,
        "not json",
        '{"trade_id":2,"Price":5.0,"time_ms":1}',
        '{"trade_id":"3","price":"NaN","time_ms":1,"note":"ok"}',
        '{"trade_id":4,"price":1',
    ]
    out = {r.msg_offset: r for r in decode(_records(spark, values), carry=("msg_offset",)).collect()}
    for i in (0, 1):
        assert (out[i].trade_id, out[i].price, out[i].time_ms, out[i].is_best_match) == (1, 100.0, 1682899200100, True)
    assert out[2].time_ms == 1682899200000 and out[2].base_quantity == 100.0
    assert out[0].symbol == "X-Q"
    for i in (3, 4, 7):
        assert out[i].trade_id is None and out[i].price is None
    assert out[5].price is None and out[5].trade_id == 2
    assert out[6].trade_id is None and out[6].price is None and out[6].time_ms == 1
    bad = {r.msg_offset: r.reason for r in undecodable(_records(spark, values), carry=("msg_offset",)).collect()}
    assert bad == {3: "null_value", 4: "not_json", 5: "no_trade", 6: "no_trade", 7: "not_json"}


def test_encode_then_decode_gives_the_row_back(spark):
    rows = [(1, "A-B", 0.1, 3.0, None, 1682899200100, None, True), (2, "Ω-Ü", 1e-9, 1e20, 2.5, -5, False, None)]
    df = spark.createDataFrame(
        rows,
        "trade_id bigint, symbol string, price double, quantity double, base_quantity double, time_ms bigint, "
        "is_buyer_maker boolean, is_best_match boolean",
    )
    back = decode(encode(df)).select(*df.columns).collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in df.collect())
    text = encode(df).select(F.col("value").cast("string")).collect()[0][0]
    assert "base_quantity" not in text


def test_layouts_normalise_and_missing_column_fails(spark):
    spaced = spark.createDataFrame(
        [(1, 1.0, 2.0, 3.0, dt.datetime(2023, 5, 1, 0, 0, 0, 100999), True, False)],
        "ID bigint, PRICE double, QUANTITY double, `BASE QUANTITY` double, TIME timestamp, "
        "`IS BUYER MAKER` boolean, `IS BEST MATCH` boolean",
    )
    r = normalize_trades(spaced).collect()[0]
    assert r.time_ms == 1682899200100 and r.base_quantity == 3.0 and r.is_best_match is False
    with pytest.raises(ValueError):
        normalize_trades(spaced.drop("PRICE"))


def test_zone_free_trade_time_reads_as_utc_in_any_session(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(1, 1.0, 1.0, 1.0, True, True)],
            "id bigint, price double, quantity double, base_quantity double, is_buyer_maker boolean, "
            "is_best_match boolean",
        ).withColumn("time", F.expr("TIMESTAMP_NTZ'1969-12-31 23:59:59.9995'"))
        r = normalize_trades(df).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.time_ms == -1


def test_raw_line_reader_names_files(spark, tmp_path):
    from kandela.sources.csv_lines import read_csv_lines

    (tmp_path / "XUSDQ-trades-2023-10.csv").write_text("1,1,1,1,1,true,true\n")
    rows = read_csv_lines(spark, str(tmp_path)).collect()
    assert [(r.file_name, r.line) for r in rows] == [("XUSDQ-trades-2023-10.csv", "1,1,1,1,1,true,true")]
