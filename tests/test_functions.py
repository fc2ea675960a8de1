"""Column functions: word splitting, name masking, payload decoding and encoding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopflow.functions.payloads import decode_orders, parse_event_time
from shopflow.functions.text import mask_name, split_words
from shopflow.plans.orders import order_messages
from shopflow.sources.records import KAFKA_RECORD_SCHEMA

UTC = dt.timezone.utc


def records(spark, values):
    """Kafka-shaped records with the given payload texts (made up for the test)."""
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    rows = [(None, None if v is None else v.encode("utf-8"), "order_events", 0, i,
             base + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


def test_split_words_keeps_empty_tokens_and_tabs(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("a\tb c",), ("Word, word.",)], "line string")
    got = [r[0] for r in df.select(split_words(F.col("line"))).collect()]
    assert got == [["a", "", "b", ""], [""], ["a\tb", "c"], ["Word,", "word."]]


def test_mask_name_cases(spark):
    names = [None, "", " lead", "张三", "Ada", "Émile", "x"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(mask_name(F.col("name"))).collect()]
    assert got == ["Unknown", "Unknown", " ****", "张****", "A****", "É****", "x****"]


def test_decode_field_rules(spark):
    payloads = [
        '{"type": "order", "order_id": "o1", "user_id": "7", "amount": 12.5, "timestamp": "2026-03-02 10:00:01"}',
        '{"order_id": "o2", "amount": "12.5", "timestamp": "2026-03-02 10:00:02"}',   # quoted amount
        '{"order_id": "o3", "amount": ',                                              # truncated
        "",
        None,
        "[1, 2]",
        '{"order_id": "o4", "city": null, "amount": 3, "extra": {"x": 1}, "timestamp": "03/02/2026 10:00"}',
        '{"order_id": " o5 ", "city": "Sāo Ravel", "timestamp": "2026-03-02 10:00:05.5"}',
    ]
    rows = decode_orders(records(spark, payloads)).orderBy("offset").collect()
    assert len(rows) == len(payloads)
    assert (rows[0].type, rows[0].user_id, rows[0].amount) == ("order", "7", 12.5)
    assert rows[0].event_time == dt.datetime(2026, 3, 2, 10, 0, 1)
    assert (rows[1].order_id, rows[1].amount) == ("o2", None)
    assert rows[1].event_time is not None
    for broken in rows[2:6]:
        assert all(getattr(broken, f) is None for f in
                   ("type", "order_id", "user_id", "city", "amount", "event_time"))
    assert (rows[6].order_id, rows[6].city, rows[6].amount, rows[6].event_time) == ("o4", None, 3.0, None)
    assert (rows[7].order_id, rows[7].city, rows[7].event_time) == (" o5 ", "Sāo Ravel", None)


def test_event_time_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("2026-03-08 02:30:00",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = df.select(F.unix_micros(parse_event_time(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2026, 3, 8, 2, 30, tzinfo=UTC).timestamp()) * 1_000_000


def test_order_messages_round_trip(spark, odd_dir):
    """Decoding a published message gives back its id, city, rounded amount and time."""
    from shopflow.plans.orders import decode_order_payloads
    decoded = decode_order_payloads(spark, odd_dir)
    messages = order_messages(decoded)
    assert messages.count() == decoded.where("order_id IS NOT NULL").count()
    back = decode_orders(messages.select(
        F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("order_events").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType")))
    want = decoded.where("order_id IS NOT NULL").select(
        "order_id", "city", F.round("amount", 2).alias("amount"),
        F.date_trunc("second", "event_time").alias("event_time"))
    got = back.select("order_id", "city", "amount", "event_time")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_kafka_messages_are_unkeyed_utf8(spark, small_dir):
    from shopflow.plans.orders import decode_order_payloads
    from shopflow.sinks.kafka import as_kafka_messages
    messages = as_kafka_messages(order_messages(decode_order_payloads(spark, small_dir)))
    assert [f.dataType.simpleString() for f in messages.schema.fields] == ["binary", "binary"]
    assert messages.where("key IS NOT NULL").count() == 0
    first = messages.first()
    assert bytes(first.value).decode("utf-8").startswith("{")


def test_scoped_conf_restores_unset_keys(spark):
    from shopflow.session import scoped_conf
    key = "spark.sql.shopflow.test.setting"
    with scoped_conf(spark, {key: "1"}):
        assert spark.conf.get(key) == "1"
    assert spark.conf.get(key, None) is None


def test_invalid_utf8_payloads_do_not_fail_decoding(spark):
    # Byte strings made up for the test: invalid UTF-8 inside and instead of JSON.
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    values = [b'{"order_id": "a\xff\xfe", "amount": 1, "timestamp": "2026-03-02 00:00:01"}',
              b"\xff\xfe\x00", b'{"order_id": "ok"}']
    raw = spark.createDataFrame(
        [(None, v, "order_events", 0, i, base, 0) for i, v in enumerate(values)], KAFKA_RECORD_SCHEMA)
    rows = decode_orders(raw).orderBy("offset").collect()
    assert [r.amount for r in rows] == [1.0, None, None]
    assert rows[0].event_time is not None and rows[1].order_id is None and rows[2].order_id == "ok"


def test_non_numeric_literals_make_a_payload_undecodable(spark):
    # Payloads made up for the test: NaN and Infinity are not valid JSON numbers.
    raw = records(spark, ['{"order_id": "n", "amount": NaN}', '{"order_id": "i", "amount": Infinity}',
                          '{"order_id": "h", "amount": 1e400}'])
    rows = decode_orders(raw, with_decodable=True).orderBy("offset").collect()
    assert [(r.decodable, r.order_id) for r in rows[:2]] == [(False, None), (False, None)]
    assert rows[2].decodable and rows[2].order_id == "h"


def test_feed_health_of_an_empty_feed_is_all_zeros(spark):
    from shopflow.plans.orders import feed_health
    empty = spark.createDataFrame([], KAFKA_RECORD_SCHEMA)
    row = feed_health(empty).first().asDict()
    assert row == {"records": 0, "undecodable": 0, "missing_event_time": 0,
                   "missing_amount": 0, "repeated_values": 0}


def test_only_one_complete_object_decodes(spark):
    """The payloads are made up for the test."""
    broken = ['{"order_id": "a"} trailing', '{"order_id": "a"}{"order_id": "b"}', '{"order_id": "a"},{"order_id": "b"}',
              '{"order_id": "a"}}', "{'order_id': 'a'}", '[{"order_id": "a"}]', "null", ""]
    rows = decode_orders(records(spark, broken), with_decodable=True).collect()
    assert len(rows) == len(broken) and not any(r.decodable or r.order_id for r in rows)


def test_quoted_numbers_are_no_amounts(spark):
    payloads = [f'{{"order_id": "a", "amount": "{text}"}}' for text in ("NaN", "Infinity", "5")]
    assert [(r.order_id, r.amount) for r in decode_orders(records(spark, payloads)).collect()] == [("a", None)] * 3
