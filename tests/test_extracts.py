"""Loading extract lines by header, against a plain-Python statement of the rules."""

import os
import tempfile

from compare import assert_same_rows
from extract_rules import load
from rows import VALID
from tarmac.schema import RAW_COLUMNS
from tarmac.sources.extracts import parse_extract_lines, read_extract_files, read_flights_csv
from tarmac.sources.tables import read_csv_lines

LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def _line(values, order):
    return ",".join("" if values[c] is None else values[c] for c in order)


def _made_up_lines():
    """Extract lines written for this test, with every kind of dirt."""
    order = list(RAW_COLUMNS)
    reordered = list(reversed(RAW_COLUMNS))
    header_a, header_b = ",".join(order), ",".join(reordered)
    quoted = dict(VALID, TailNum='"N1,2""X"', Origin='""', Dest='"OMC"')
    lines = [
        ("a.csv", header_a), ("a.csv", _line(VALID, order)), ("a.csv", _line(quoted, order)),
        ("a.csv", ""), ("a.csv", header_a), ("a.csv", _line(VALID, order)[:40]),
        ("a.csv", _line(VALID, order) + "," + _line(VALID, order)),
        ("a.csv", '# a comment, with "an unclosed quote'),
        ("b.csv", header_b), ("b.csv", _line(VALID, reordered)),
        ("c.csv", header_a.replace("TailNum", "Tail")), ("c.csv", _line(VALID, order)),
    ]
    numbered, counters = [], {}
    for i, (f, line) in enumerate(lines, start=1):
        counters[f] = counters.get(f, 0) + 1
        numbered.append((i, f, counters[f], line))
    return numbered


def test_made_up_lines(spark):
    lines = _made_up_lines()
    records, bad = load(lines)
    parsed = parse_extract_lines(spark.createDataFrame(lines, LINES_SCHEMA))
    assert_same_rows(parsed.records, records)
    assert_same_rows(parsed.bad_lines, bad)
    got = {(r.file_name, r.line_no): r for r in parsed.records.collect()}
    assert got[("a.csv", 3)].TailNum == 'N1,2"X' and got[("a.csv", 3)].Origin == ""
    assert got[("a.csv", 3)].Dest == "OMC" and got[("a.csv", 2)].CancellationCode is None
    assert got[("b.csv", 2)].asDict()["Year"] == "2007"
    unclosed = [b for b in bad if b[3].startswith("#")]
    assert unclosed and unclosed[0][4] is None


def test_every_line_is_loaded_or_bad(spark, sf01):
    lines = read_csv_lines(spark, sf01)
    parsed = parse_extract_lines(lines)
    rows = [tuple(r) for r in lines.collect()]
    headers = {r[1]: r[3] for r in rows if r[2] == 1}
    others = [r for r in rows if r[2] != 1 and r[3] != "" and r[3] != headers.get(r[1])]
    loaded = {(r.file_name, r.line_no) for r in parsed.records.select("file_name", "line_no").collect()}
    bad = {(r.file_name, r.line_no) for r in parsed.bad_lines.collect()}
    assert not loaded & bad
    assert loaded | bad == {(r[1], r[2]) for r in others}


def test_table_lines_match_plain_rules(spark, sf01):
    lines = read_csv_lines(spark, sf01)
    records, bad = load([tuple(r) for r in lines.collect()])
    parsed = parse_extract_lines(lines)
    assert_same_rows(parsed.records, records)
    assert_same_rows(parsed.bad_lines, bad)


def test_files_on_disk_round_trip(spark):
    lines = _made_up_lines()
    folder = tempfile.mkdtemp(prefix="extracts-")
    by_file = {}
    for _, f, _, line in lines:
        by_file.setdefault(f, []).append(line)
    for f, text in by_file.items():
        with open(os.path.join(folder, f), "w", newline="") as out:
            out.write("\r\n".join(text) + "\r\n")
    from_disk = read_flights_csv(spark, folder)
    in_memory = parse_extract_lines(spark.createDataFrame(lines, LINES_SCHEMA))
    def keyed(records):
        return sorted((os.path.basename(r.file_name), *r[1:]) for r in records.collect())
    assert keyed(from_disk.records) == keyed(in_memory.records)
    assert len(keyed(from_disk.bad_lines.select("file_name", "line_no", "line"))) == len(
        keyed(in_memory.bad_lines.select("file_name", "line_no", "line")))


def test_line_numbers_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="split-files-")
    expected = []
    for f in range(2):
        name = os.path.join(folder, f"part{f}.csv")
        with open(name, "w") as out:
            for i in range(1, 30001):
                line = f"{f},{i}," + "x" * (i % 37)
                out.write(line + "\n")
                expected.append((f"part{f}.csv", i, line))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_extract_files(spark, folder)
        assert lines.rdd.getNumPartitions() > 4
        got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
        ids = lines.select("line_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == sorted(expected)
    assert ids == len(expected)


def test_header_join_without_broadcast(spark, sf01):
    lines = read_csv_lines(spark, sf01)
    records, bad = load([tuple(r) for r in lines.collect()])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        parsed = parse_extract_lines(lines)
        parsed.records.write.format("noop").mode("overwrite").save()
        plan = parsed.records._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert_same_rows(parsed.records, records)
        assert_same_rows(parsed.bad_lines, bad)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
