import csv
import io
import os

import pyarrow as pa
import pytest

from quarry.operators import text
from quarry.plans import airports
from tests.compare import assert_same, duck
from tests.tables import write_table

# Made-up lines covering empty lines, doubled, leading and trailing spaces, tabs and a CR.
LINES = ["", " ", "a  b ", "The the THE", "x\ty\r", "naïve café, naïve", "one"]


def lines_df(spark):
    return spark.createDataFrame([(i, v) for i, v in enumerate(LINES)], "line_id bigint, value string")


def test_tokenize_keeps_empty_tokens(spark):
    got = text.tokenize(lines_df(spark), "value", "line_id").collect()
    want = [(i, p, t) for i, v in enumerate(LINES) for p, t in enumerate(v.split(" "))]
    assert_same(got, want)


def test_word_count_and_reduce_agree_with_python(spark):
    counts = {}
    for v in LINES:
        for t in v.split(" "):
            counts[t] = counts.get(t, 0) + 1
    want = list(counts.items())
    assert_same(text.word_count(lines_df(spark)).collect(), want)
    assert_same(text.word_count_by_reduce(lines_df(spark)).collect(), want)
    assert sum(n for _, n in want) == sum(len(v.split(" ")) for v in LINES)


def test_word_groups_repeat_line_ids(spark):
    got = {r["word"]: (r["line_ids"], r["n"]) for r in text.word_groups(lines_df(spark), "line_id").collect()}
    assert got["naïve"] == ([5, 5], 2)
    assert got[""] == ([0, 1, 1, 2, 2], 5)
    assert got["the"] == ([3], 1)


def test_naive_field_split(spark):
    rows = [(1, '1,"A, B","x"'), (2, ""), (3, 'a,,b\r')]
    df = spark.createDataFrame(rows, "line_id bigint, value string")
    got = text.strip_and_split_fields(df, "value", "line_id").collect()
    want = [(i, k, f) for i, v in rows for k, f in enumerate(v.replace('"', "").split(","))]
    assert_same(got, want)


AIRPORT_SCHEMA = pa.schema([("line_id", pa.int64()), ("value", pa.string())])
# Made-up airport lines: valid, quoted comma, blank, too few fields, CR ending, bad number, repeat.
AIRPORT_LINES = [
    '1,"Alpha Field","Alpha","Norland","AAA","AAAA",1.0,2.0,10,1,"E","Norland/Alpha"',
    '2,"Beta, East","Beta","Norland","","BBBB",1.0,2.0,10,1,"E","\\N"',
    "",
    '3,"Gamma","Gamma","Sudland","GGG"',
    '4,"Delta","Delta","Sudland","DDD","DDDD",1.0,2.0,10,1,"E","Sudland/Delta"\r',
    'x5,"Eps","Eps","Sudland","EEE","EEEE",1.0,2.0,10,1,"E","Sudland/Eps"',
    '1,"Alpha Field","Alpha","Norland","AAA","AAAA",1.0,2.0,10,1,"E","Norland/Alpha"',
    '6,"Zeta","Zeta"," norland ","ZZZ","ZZZZ",1.0,2.0,10,1,"E","x"',
]


def _expected_country_counts(lines):
    per = {}
    for v in lines:
        if v.endswith("\r"):
            v = v[:-1]
        fields = next(csv.reader(io.StringIO(v))) if v.strip() else []
        if len(fields) != 12 or not fields[0].lstrip("+-").isdigit():
            continue
        n, ids = per.get(fields[3], (0, set()))
        per[fields[3]] = (n + 1, ids | {int(fields[0])})
    return [(c, n, len(ids)) for c, (n, ids) in per.items()]


def test_airport_country_counts_match_csv_module(spark, scratch):
    write_table(scratch, "airport_lines",
                [{"line_id": i, "value": v} for i, v in enumerate(AIRPORT_LINES)], AIRPORT_SCHEMA)
    quarantine = f"{scratch}/quarantine"
    got = airports.airport_country_counts(spark, scratch, quarantine).collect()
    assert_same(got, _expected_country_counts(AIRPORT_LINES))
    reasons = {r["line_id"]: r["reason"] for r in spark.read.parquet(quarantine).collect()}
    assert set(reasons) == {2, 3, 5}
    assert reasons[3] == "expected 12 fields, found 5"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_airport_country_counts_on_stored_lines(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    lines = [v for (v,) in duck(tables, "SELECT value FROM airport_lines")]
    quarantine = f"{scratch}/quarantine"
    got = airports.airport_country_counts(spark, tables, quarantine).collect()
    assert_same(got, _expected_country_counts(lines))
    n_valid = sum(r["n_lines"] for r in got)
    assert spark.read.parquet(quarantine).count() == len(lines) - n_valid


def test_word_line_ranges_reassemble_word_groups(spark):
    df = lines_df(spark)
    whole = {r["word"]: (r["line_ids"], r["n"]) for r in text.word_groups(df, "line_id").collect()}
    parts = {}
    for r in text.word_line_ranges(df, "line_id", span=2).collect():
        assert len(set(r["line_ids"])) <= 2
        assert all(r["range_start"] <= i < r["range_start"] + 2 for i in r["line_ids"])
        parts.setdefault(r["word"], []).append((r["range_start"], r["line_ids"], r["n"]))
    assert set(parts) == set(whole)
    for word, rows in parts.items():
        rows.sort()
        ids = [i for _, chunk, _ in rows for i in chunk]
        assert (ids, sum(n for _, _, n in rows)) == whole[word]


def test_odd_airport_lines_are_counted_or_set_aside(spark, scratch):
    # Made-up lines: a very long number, one with a sign, and far too many quoted fields.
    rest = ',"A, b","C","Land","","X",1,2,3,4,"E","Z"'
    lines = [(1, "9223372036854775807" + rest), (2, "+9223372036854775807" + rest),
             (3, ",".join(['"x"'] * 100_000)), (4, "12a" + rest)]
    df = spark.createDataFrame(lines, "line_id long, value string")
    df.write.parquet(f"{scratch}/airport_lines.parquet")
    got = airports.airport_country_counts(spark, scratch, f"{scratch}/aside").collect()
    assert [tuple(r) for r in got] == [("Land", 2, 1)]
    aside = {r["line_id"]: r["reason"] for r in spark.read.parquet(f"{scratch}/aside").collect()}
    assert aside == {3: "expected 12 fields, found 100000", 4: "airport number is not an integer"}
