import datetime
import os

from quarry.sources.csv import read_csv, read_csv_headerless, write_csv
from quarry.sources.export import export_slices
from quarry.sources.text import read_text_lines, write_text_lines
from tests.compare import assert_same


def test_csv_round_trip_keeps_spaces_nulls_and_instants(spark, scratch):
    ts = datetime.datetime(2026, 2, 3, 4, 5, 6, 789012)
    # Made-up rows: text with surrounding spaces, a comma and quotes, and nulls of every type.
    rows = [(1, " married", "a,b", ts, -5), (2, None, 'say "hi"', None, None)]
    df = spark.createDataFrame(rows, "id int, s string, t string, at timestamp, n int")
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["int", "string", "string",
                                                                       "timestamp", "int"]
    assert_same(back.collect(), rows)


def test_headerless_csv_names_columns(spark, scratch):
    df = spark.createDataFrame([(5.1, "x "), (None, "y")], "a double, b string")
    write_csv(df, f"{scratch}/h", header=False)
    back = read_csv_headerless(spark, f"{scratch}/h", ["len", "label"])
    assert back.columns == ["len", "label"]
    assert_same(back.collect(), [(5.1, "x "), (None, "y")])


def test_text_lines_split_at_lf_cr_and_crlf(spark, scratch):
    path = os.path.join(scratch, "t.txt")
    with open(path, "wb") as f:
        f.write("a\r\n\n\tb c \rnaïve\n".encode())
    got = [r["value"] for r in read_text_lines(spark, path).collect()]
    assert got == ["a", "", "\tb c ", "naïve"]


def test_write_text_lines_in_order(spark, scratch):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "")], "k long, v string").repartition(3)
    write_text_lines(df, "v", f"{scratch}/out", order_by="k")
    assert [r["value"] for r in read_text_lines(spark, f"{scratch}/out").collect()] == ["a", "", "c"]


def test_export_slices_writes_each_row_once_even_when_rerun(spark, scratch):
    df = spark.range(0, 500).selectExpr("id", "CAST(id AS STRING) AS s").repartition(4)
    folder = f"{scratch}/export"
    assert export_slices(df, folder) == 500
    assert export_slices(df, folder) == 500  # a rerun replaces every slice's file
    files = [f for f in os.listdir(folder) if not f.startswith(".")]
    assert len(files) == 4
    assert_same(spark.read.parquet(folder).collect(), df.collect())
