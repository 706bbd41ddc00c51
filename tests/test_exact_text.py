"""Text that only just misses an exact shape, and records with empty fields in front."""

from chronoledger.functions.expressions import month_start, parse_date_text, parse_timestamp_text


def test_trailing_newline_is_no_date_or_time(spark):
    df = spark.createDataFrame([("2024-01-05", "2024-01-05 10:00:00"), ("2024-01-05\n", "2024-01-05 10:00:00\n")], "d string, t string")
    rows = df.select(parse_date_text("d").isNull(), parse_timestamp_text("t").isNull()).collect()
    assert [tuple(r) for r in rows] == [(False, False), (True, True)]


def test_impossible_expiry_year_is_null(spark):
    df = spark.createDataFrame([(2024, 14), (2147483647, 1), (2024, 2147483647), (None, 1)], "y int, m int")
    assert [str(r[0]) for r in df.select(month_start("y", "m")).collect()] == ["2025-02-01", "None", "None", "None"]
