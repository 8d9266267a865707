import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.binning import equal_width_bin
from quarry.functions.render import plain_text
from quarry.operators import profile
from tests.compare import assert_same


def test_bins_are_exact_at_edges(spark):
    # 10 * 0.03 / 0.1 is 2.9999999999999996 in floating point; the exact bin is 3.
    df = spark.createDataFrame([(0.0,), (0.03,), (0.06,), (0.09,), (0.1,), (None,)], "v double")
    got = df.select(equal_width_bin(F.col("v"), F.lit(0.0), F.lit(0.1), 10).alias("b")).collect()
    assert [r["b"] for r in got] == [0, 3, 6, 9, 9, None]


@pytest.mark.parametrize("unit", ["1e-13", "1", "1e20", "1e300"])
def test_bins_do_not_depend_on_magnitude(spark, unit):
    values = [float(f"{i}{unit[1:] or 'e0'}") for i in range(11)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(equal_width_bin(F.col("v"), F.lit(values[0]), F.lit(values[-1]), 10).alias("b"))
    assert [r["b"] for r in got.collect()] == [*range(10), 9]


def test_large_whole_numbers_bin_exactly(spark):
    top = 9223372036854775807
    df = spark.createDataFrame([(0,), (top // 10,), (top // 10 + 1,), (top,)], "v bigint")
    got = df.select(equal_width_bin(F.col("v"), F.lit(0), F.lit(top), 10).alias("b")).collect()
    assert [r["b"] for r in got] == [0, 0, 1, 9]


def test_numbers_are_written_without_exponent(spark):
    cases = {1e20: "100000000000000000000.0", 1e-19: "0.0000000000000000001", -1.25e-5: "-0.0000125",
             1.2345678e7: "12345678.0", -1.23456789e7: "-12345678.9", 0.0: "0.0", 286.26: "286.26"}
    df = spark.createDataFrame([(v,) for v in cases], "v double")
    got = df.select(plain_text(F.col("v"), T.DoubleType()).alias("t")).collect()
    assert [r["t"] for r in got] == list(cases.values())


def test_constant_column_bins_to_zero(spark):
    df = spark.createDataFrame([(5,), (5,)], "v int")
    got = df.select(equal_width_bin(F.col("v"), F.lit(5), F.lit(5), 10).alias("b")).collect()
    assert [r["b"] for r in got] == [0, 0]


def test_describe_handles_empty_single_constant_and_null(spark):
    df = spark.createDataFrame([(1, None, 7.0), (None, None, 7.0)], "a int, `b c` double, d double")
    got = profile.describe_numeric(df, ["a", "b c", "d"]).collect()
    assert_same(got, [(1, "a", 1, 1.0, None, 1.0, 1.0), (2, "b c", 0, None, None, None, None),
                      (3, "d", 2, 7.0, 0.0, 7.0, 7.0)])
    empty = profile.describe_numeric(df.limit(0), ["a"]).collect()
    assert_same(empty, [(1, "a", 0, None, None, None, None)])


def test_correlation_nulls_constants_and_pairs(spark):
    rows = [(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0), (None, 1.0, 3.0)]
    df = spark.createDataFrame(rows, "x double, y double, k double")
    got = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in
           profile.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert got[("x", "y")][0] == 3 and abs(got[("x", "y")][1] - 0.9933992677987828) < 1e-12
    assert got[("x", "k")] == (3, None)
    assert got[("y", "k")] == (4, None)


def test_histograms_include_empty_bins_and_skip_all_null_columns(spark):
    df = spark.createDataFrame([(0, None), (10, None), (10, None)], "a int, z int")
    got = profile.column_histograms(df, ["a", "z"], 10).collect()
    assert len(got) == 10 and sum(r["n"] for r in got) == 3
    by_bin = {r["bin"]: (r["bin_lo"], r["bin_hi"], r["n"]) for r in got}
    assert by_bin[0] == (0.0, 1.0, 1) and by_bin[9] == (9.0, 10.0, 2) and by_bin[5][2] == 0


def test_share_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("a",)] * 1 + [("b",)] * 15, "s string")
    got = {r["s"]: r["share_pct"] for r in profile.share_of_total(df, "s").collect()}
    assert got == {"a": 6.3, "b": 93.8}
    three = spark.createDataFrame([("x",)] * 90 + [("y",)] * 60 + [(None,)] * 70, "s string")
    got = {r["s"]: r["share_pct"] for r in profile.share_of_total(three, "s").collect()}
    assert got == {"x": 40.9, "y": 27.3, None: 31.8}


def test_preview_text_forms(spark):
    ts = datetime.datetime(2026, 1, 2, 3, 4, 5, 600)
    df = spark.createDataFrame([(2, 1080900.0, 1e7, "b ", ts), (1, 286.26, None, None, None)],
                               "id bigint, p double, q double, s string, t timestamp")
    got = {r["column_name"]: r for r in profile.preview_transposed(df, ["id"], 5).collect()}
    assert got["id"]["row_1"] == "1" and got["id"]["row_2"] == "2" and got["id"]["row_3"] is None
    assert got["p"]["row_1"] == "286.26" and got["p"]["row_2"] == "1080900.0"
    assert got["q"]["row_2"] == "10000000.0" and got["q"]["row_1"] is None
    assert got["s"]["row_2"] == "b "
    assert got["t"]["row_2"] == "2026-01-02 03:04:05.000600"
    assert [got[c]["position"] for c in ["id", "p", "q", "s", "t"]] == [1, 2, 3, 4, 5]


def test_scatter_grid_and_line_series(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (1.0, None), (0.5, 0.25)], "x double, y double")
    cells = {(r["x_bin"], r["y_bin"]): r["n"] for r in profile.scatter_grid(df, "x", "y", 20).collect()}
    assert cells == {(0, 0): 1, (19, 19): 1, (10, 5): 1}
    series = profile.line_series(df, "x", "y").collect()
    assert [(r["x"], r["n"]) for r in series] == [(0.0, 1), (0.5, 1), (1.0, 1)]
