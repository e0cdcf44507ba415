"""Edge cases of the column rules, one row per case, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from replenish.config import SIZE_ALIASES_INVENTORY, SIZE_ALIASES_ISSUES, SIZE_ALIASES_RETURNS
from replenish.functions import (
    blank_missing,
    is_dirty_size,
    normalize_region,
    normalize_size,
    parse_flag,
    parse_iso_date,
    parse_plain_decimal,
    parse_whole_number,
    plain_number,
    round_ratio,
    trim_ws,
    week_of_year,
    week_start,
)


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_sizes_per_feed(spark):
    raw = ["xs", "LL", "X-Small", "M.", "", None, " m ", "Extra Large", " XL\t", "xxl"]
    assert one_col(spark, raw, lambda c: normalize_size(c, SIZE_ALIASES_ISSUES)) == [
        "XS", "L", "XS", "UNK", "UNK", "UNK", "M", "XL", "XL", "XXL"]
    assert one_col(spark, raw, lambda c: normalize_size(c, SIZE_ALIASES_RETURNS)) == [
        "XS", "L", "UNK", "UNK", "UNK", "UNK", "M", "XL", "XL", "XXL"]
    assert one_col(spark, raw, lambda c: normalize_size(c, SIZE_ALIASES_INVENTORY)) == [
        "XS", "UNK", "UNK", "UNK", "UNK", "UNK", "M", "UNK", "XL", "XXL"]


def test_regions(spark):
    raw = [" scl ", "Stgo", "Sao Paulo", "Bogotá", "São Paulo", "Quito", "", None, "\tmiami ",
           "SP", "bogota"]
    assert one_col(spark, raw, normalize_region) == [
        "SCL", "SCL", "GRU", "BOG", "UNK_REGION", "UNK_REGION", "UNK_REGION", "UNK_REGION",
        "MIA", "UNK_REGION", "BOG"]


def test_dates(spark):
    raw = ["2024-02-29", "2024-2-9", "31/01/2024", " 2024-01-01", "2023-02-30",
           "2024-01-01T00:00:00", "2024-01-01\n", ""]
    assert one_col(spark, raw, parse_iso_date) == [dt.date(2024, 2, 29)] + [None] * 7


def test_dates_are_cast_not_parsed_by_a_format(spark, capsys):
    raw = ["2000-02-29", "1900-02-29", "2024-00-10", "2024-13-01", "2024-12-00", "9999-12-31", "2024", "2024-01", "+2024-01-01"]
    assert one_col(spark, raw, parse_iso_date) == [dt.date(2000, 2, 29)] + [None] * 4 + [dt.date(9999, 12, 31)] + [None] * 3
    spark.range(1).select(parse_iso_date(F.col("id").cast("string"))).explain()
    plan = capsys.readouterr().out
    assert "as date" in plan and "gettimestamp" not in plan


def test_quantities_and_stock(spark):
    raw = ["2", "0", "-1", "2.0", "abc", "", "1e2", " 35", "1,200", "007", "99999999999999999999"]
    assert one_col(spark, raw, parse_whole_number) == [
        2, 0, -1, None, None, None, None, None, None, 7, None]
    assert one_col(spark, ["14", "21.5", "14d", " 18", "N/A", "-3"], parse_plain_decimal) == [
        14, 21.5, None, None, None, -3]


def test_flags_and_blanking(spark):
    assert one_col(spark, ["xs", None, "LL", "", "M"], is_dirty_size) == [
        False, False, True, True, False]
    assert one_col(spark, ["1", "0", "true", "", None, "SI"], parse_flag) == [
        True, False, False, False, False, False]
    assert one_col(spark, ["N/A", "NULL", "null", None, "n/a ", "x", "NaN"], blank_missing) == [
        "", "", "", "", "n/a ", "x", ""]
    assert one_col(spark, ["  a b\t", "　z"], trim_ws) == ["a b", "z"]


def test_calendar(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2024, 1, 10), dt.date(2023, 12, 31)]
    assert one_col(spark, days, week_start, "date") == [
        dt.date(2021, 12, 26), dt.date(2022, 1, 2), dt.date(2024, 1, 7), dt.date(2023, 12, 31)]
    assert one_col(spark, days, week_of_year, "date") == [0, 1, 1, 53]


def test_week_start_matches_python_on_every_day(spark):
    start = dt.date(2021, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(2300)]
    got = one_col(spark, days, week_start, "date")
    want = [d - dt.timedelta(days=(d.weekday() + 1) % 7) for d in days]
    assert got == want
    weeks = one_col(spark, days, week_of_year, "date")
    assert weeks == [int(d.strftime("%U")) for d in days]


def test_exact_rounding(spark):
    df = spark.createDataFrame([(41, 40), (1, 8), (-5, 2), (7, 3), (5, 0), (1025, 1000)],
                               "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert [None if g is None else float(g) for g in got] == [1.03, 0.13, -2.5, 2.33, None, 1.03]
    text = df.select(plain_number(round_ratio(F.col("n"), F.col("d"), 1))).collect()
    assert [r[0] for r in text] == ["1", "0.1", "-2.5", "2.3", None, "1"]
