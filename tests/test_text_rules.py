"""Text that looks right but for its end, and messages that go on after their value."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.functions.dates import iso_text_to_utc
from ledgerlake.functions.names import first_number_in_name, is_uuid_text, strip_carriage_return
from ledgerlake.functions.numbers import text_to_amount, text_to_long
from ledgerlake.operators.messages import is_json_object


def value(spark, column, text):
    return spark.createDataFrame([(text,)], "x string").select(column(F.col("x")).alias("y")).first()["y"]


def test_line_ends_are_part_of_a_field(spark):
    assert not value(spark, is_uuid_text, "0b0c7ea1-1111-4222-8333-444455556666\n")
    assert value(spark, text_to_long, "2\r") is None
    assert value(spark, text_to_amount, "50.00\r") is None
    assert value(spark, strip_carriage_return, "a\r\r") == "a\r"


def test_numbers_beyond_64_bits_sort_last(spark):
    assert value(spark, first_number_in_name, "batch_20221001000000000000001.csv") == 2**63 - 1


def test_offsets_without_minutes(spark):
    assert value(spark, iso_text_to_utc, "2022-10-01T12:00:00+03") == dt.datetime(2022, 10, 1, 9)
    assert value(spark, iso_text_to_utc, "2022-10-01T12:00:00-03:30") == dt.datetime(2022, 10, 1, 15, 30)


def test_only_whole_json_objects_count(spark):
    assert value(spark, is_json_object, ' {"a": 1} ')
    for text in ('{"a": 1} trailing', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "[1]", '{"a": 1', None):
        assert not value(spark, is_json_object, text)
