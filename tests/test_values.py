"""Typed values: instants, response classes, counted sizes, UTC parts."""

import datetime as dt

from pyspark.sql import functions as F

from hitlog.functions.values import counted_size, parse_instant, status_category, utc_date, utc_weekday

# Values in these tests are made up for the test.


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).collect()[0]["x"]


def test_instant_honours_offset(spark):
    got = _one(spark, parse_instant, "02/Mar/2024:23:30:00 -0700")
    assert got == dt.datetime(2024, 3, 3, 6, 30, 0)


def test_month_in_any_case(spark):
    assert _one(spark, parse_instant, "04/may/2026:00:45:19 +0000") == dt.datetime(2026, 5, 4, 0, 45, 19)
    assert _one(spark, parse_instant, "04/MAY/2026:00:45:19 +0530") == dt.datetime(2026, 5, 3, 19, 15, 19)


def test_bad_times_are_null(spark):
    for text in ["31/Feb/2024:00:00:00 +0000", "31/Apr/2026:00:00:00 +0000", "2/Mar/2024:23:30:00 -0700",
                 "02/Mar/2024:23:30:00", "2024-03-02T23:30:00Z", "", "junk", None]:
        assert _one(spark, parse_instant, text) is None, text


def test_weekday_and_date_are_utc(spark):
    ts = parse_instant(F.lit("02/Mar/2024:23:30:00 -0700"))
    row = spark.range(1).select(utc_date(ts).alias("d"), utc_weekday(ts).alias("w")).collect()[0]
    assert row["d"] == dt.date(2024, 3, 3) and row["w"] == 1


def test_status_classes(spark):
    cases = {"200": "Success", "299": "Success", "0200": "Success", "400": "Client Error", "499": "Client Error",
             "500": "Server Error", "599": "Server Error", "199": "Other", "300": "Other", "399": "Other",
             "600": "Other", "xxx": "Other", "-": "Other", "": "Other", "1000": "Other", "099": "Other",
             "+200": "Other", " 200": "Other", None: "Other"}
    for code, label in cases.items():
        assert _one(spark, status_category, code) == label, code


def test_integer_status_is_accepted(spark):
    assert _one(spark, status_category, 404, "bigint") == "Client Error"


def test_counted_sizes(spark):
    cases = {"512": 512, "00123": 123, "-": None, "": None, "12.5": None, "-1": None,
             "99999999999999999999": None, "6442450944": 6442450944, None: None}
    for text, value in cases.items():
        assert _one(spark, counted_size, text) == value, text
