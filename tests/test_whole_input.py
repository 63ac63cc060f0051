"""Jobs take all of their input: damaged records are told apart, none is skipped or merged by mistake.

All records here are made up, some of them damaged on purpose.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions.coerce import convert_record, to_truncated_decimal
from tunestar.operators.constraints import repeated_keys
from tunestar.plans import dimensions
from tunestar.plans.inputs import log
from tunestar.session import fresh_folder
from tunestar.sinks.warehouse import Warehouse
from tunestar.sources.json_text import single_object
from tunestar.sources.tables import listen_log


@pytest.mark.parametrize("text, malformed", [
    ('{"ts":1}', False), (' {"a":[1,{"b":"]}"}]} ', False), ("{}", False),
    ('{"ts":1}]', True), ('{"ts":1}] garbage', True), ('{"ts":1}],[{"b":2}', True), ('{"ts":1}}', True),
    ('{"ts":1},{"ts":2}', True), ('{"ts":1}{"ts":2}', True), ("[1]", True), ("1", True), ('{"ts":1', True), ('{"a":1,"a":2}', True),
])
def test_exactly_one_json_object(spark, text, malformed):
    row = spark.createDataFrame([(text,)], "t string").select(single_object(F.col("t"))[1]).first()
    assert row[0] is malformed


def test_long_fractions_are_truncated(spark):
    texts = ["0.9999999999999999999", "-0.9999999999999999999", "1.5", "12.999999999999999999999999", "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [int(r[0]) for r in df.select(to_truncated_decimal(F.col("t"), 10, 0, True).value).collect()]
    assert got == [0, 0, 1, 12, 7]


def test_first_failing_column_is_named_in_column_order(spark):
    fields = schemas.STAGING_EVENTS.fields
    wide = next(f.name for f in fields if f.metadata.get("width"))
    bad = [f.name for f in fields if not f.metadata.get("width")][-1]
    df = spark.createDataFrame([("x" * 5_000, "no number")], "w string, b string")
    _, reason, column = convert_record({wide: F.col("w"), bad: F.col("b")}, schemas.STAGING_EVENTS, text=True)
    order = [f.name for f in fields]
    assert tuple(df.select(reason, column).first()) == ("bad_value", min(wide, bad, key=order.index))


def test_repeated_times_where_clocks_are_set_forward(spark):
    times = [dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 30)] + [dt.datetime(2021, 3, 14, 2, 10, 0, 50_000)] * 2
    df = spark.createDataFrame([(t,) for t in times], "start_time timestamp_ntz")
    assert [tuple(r) for r in repeated_keys(df, "time", "start_time").collect()] == [("time", "2021-03-14 02:10:00.050", 2)]


def test_batches_are_known_by_their_whole_name(spark, odd_dir):
    warehouse = Warehouse(spark, fresh_folder(spark, "names"))
    some = listen_log(spark, odd_dir)
    assert dimensions.apply_users_batch(warehouse, some.where("ts % 2 = 0"), "a-b1")
    assert dimensions.apply_users_batch(warehouse, some.where("ts % 2 = 1"), "b1")
    assert not dimensions.apply_users_batch(warehouse, some, "b1")
