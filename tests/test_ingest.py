"""CSV line ingest: the Spark job against a plain line-by-line reading."""

from __future__ import annotations

import math

import duckdb

from tarmac.plans import ingest_jobs
from tarmac.schemas import FLIGHT_FIELDS
from tarmac.sources import csv_lines
from tests.plain_csv_reading import classify

TYPES = ["int" if t.typeName() == "integer" else "double" if t.typeName() == "double" else "str"
         for _, t in FLIGHT_FIELDS]
HEADER = ",".join(n for n, _ in FLIGHT_FIELDS)
GOOD = '1,01-01-2024,525,535,642,659,S9,"Vela, Inc.",1654,Y1,77,84,-17,-10,YIX,CXS,445,0.00,NA,0,NA,,NaN,1.5,0'


def _same(a, b):
    return all((x is None and y is None)
               or (isinstance(x, float) and isinstance(y, float) and (x == y or (math.isnan(x) and math.isnan(y))))
               or x == y for x, y in zip(a, b))


def _check(spark, files):
    rows = [(f, no, line) for f, lines in files.items() for no, line in lines.items()]
    df = spark.createDataFrame(rows, "source_file string, line_no int, line string")
    classified = csv_lines.classify_lines(df).persist()
    got_acc = {(r[0], r[1]): tuple(r[2:]) for r in csv_lines.accepted_records(classified).collect()}
    got_rej = {(r[0], r[1]): (r[2], r[3]) for r in csv_lines.rejected_lines(classified).collect()}
    want_acc, want_rej = classify(files, TYPES)
    assert set(got_acc) == set(want_acc)
    assert all(_same(got_acc[k], want_acc[k]) for k in want_acc)
    assert got_rej == want_rej
    return got_acc, got_rej


def test_made_up_lines(spark):
    # Made-up delivered files covering each rule.
    files = {
        "a.csv": {1: "﻿" + HEADER + "\r", 2: GOOD + "\r", 3: "\r", 4: HEADER, 5: GOOD[:-2],
                  6: GOOD.replace("525", "12min"), 7: GOOD.replace('"Vela, Inc."', '"Vela, Inc.'),
                  8: GOOD.replace("-17", "1e3"), 9: GOOD.replace("0.00", "0.50"), 10: GOOD,
                  11: GOOD.replace('"Vela, Inc."', '"Say ""hi"""'), 12: GOOD + ",",
                  13: GOOD.replace("525", " 525"), 14: "", 15: GOOD.replace("-17", "NaN"),
                  16: GOOD.replace("1654", "99999999999"), 17: GOOD.replace("1654", '"1654"'),
                  18: GOOD.replace("1654", '"16""54"'), 19: GOOD.replace("-17", "-17.25"),
                  20: GOOD.replace("-17", ".5"), 21: GOOD.replace("-17", "5.")},
        "b.csv": {1: HEADER, 2: GOOD.replace("S9", ""), 3: "x" * 4000},
    }
    acc, rej = _check(spark, files)
    assert rej[("a.csv", 6)][1] == "bad_number"
    assert rej[("a.csv", 7)][1] == "field_count"
    assert acc[("a.csv", 11)][7] == 'Say "hi"'
    assert rej[("a.csv", 16)][1] == "bad_number"
    assert acc[("a.csv", 17)][8] == 1654
    assert ("a.csv", 3) not in acc and ("a.csv", 3) not in rej


def test_delivered_lines(spark, small_dir):
    con = duckdb.connect()
    files = {}
    for name, no, line in con.execute(
            f"SELECT source_file, line_no, line FROM '{small_dir}/flight_lines.parquet'").fetchall():
        files.setdefault(name, {})[no] = line
    _check(spark, files)


def test_every_data_line_lands_in_exactly_one_output(spark, small_dir):
    table = ingest_jobs.run_ingest(spark, small_dir)
    accepted = csv_lines.accepted_records(table)
    rejected = csv_lines.rejected_lines(table)
    keys = accepted.select("source_file", "line_no").unionByName(rejected.select("source_file", "line_no"))
    assert keys.count() == keys.distinct().count()


def test_two_carriage_returns_are_not_a_line_end(spark):
    """One carriage return is removed; a second one belongs to the last field (made-up lines)."""
    from tarmac.schemas import FLIGHT_FIELDS
    from tarmac.sources.csv_lines import classify_lines
    header = ",".join(name for name, _ in FLIGHT_FIELDS)
    values = ",".join("1" for _ in FLIGHT_FIELDS)
    lines = spark.createDataFrame(
        [("f", 1, header + "\r"), ("f", 2, values + "\r"), ("f", 3, values + "\r\r")],
        "source_file string, line_no int, line string")
    outcomes = {r.line_no: r.outcome for r in classify_lines(lines).collect()}
    assert outcomes == {2: "accepted", 3: "rejected"}


def test_no_lines_give_no_records(spark, small_dir, tmp_path):
    from tarmac.plans.ingest_jobs import ingest_flight_csv, quarantine_flight_lines
    lines = spark.read.parquet(f"{small_dir}/flight_lines.parquet").limit(0)
    lines.write.parquet(f"{tmp_path}/flight_lines.parquet")
    assert ingest_flight_csv(spark, str(tmp_path)).count() == 0
    assert quarantine_flight_lines(spark, str(tmp_path)).count() == 0
