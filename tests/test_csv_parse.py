"""CSV parsing of made-up lines, and reading files split across several tasks."""

from __future__ import annotations

import os
import tempfile

from tablecheck.sources.csv_lines import parse_lines, read_line_files, typed_records
from tablecheck.sources.files import read_inferred, read_typed

COLS = ("ID", "NAME", "CITY")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_fields_quotes_and_nulls(spark):
    rows = [
        ("f", 1, "ID,NAME,CITY\r"),
        ("f", 2, '1,"x, y",Pune\r'),
        ("f", 3, '2,"say ""hi"", ok",'),
        ("f", 4, '3,"",  '),
        ("f", 5, "4,NA,null"),
        ("f", 6, ""),
        ("f", 7, '5,ab"c,d'),
        ("f", 8, '6,"open,d'),
        ("f", 9, "7,too,many,fields"),
        ("f", 10, "007,short"),
    ]
    parsed = parse_lines(_lines(spark, rows), COLS)
    got = {r.line_no: (r.ID, r.NAME, r.CITY) for r in parsed.records.collect()}
    assert got == {
        2: ("1", "x, y", "Pune"),
        3: ("2", 'say "hi", ok', None),
        4: ("3", None, "  "),
        5: ("4", "NA", "null"),
        7: ("5", 'ab"c', "d"),
    }
    bad = {r.line_no: (r.reason, r.expected_fields, r.found_fields) for r in parsed.malformed.collect()}
    assert bad == {8: ("unclosed_quote", 3, None), 9: ("field_count", 3, 4), 10: ("field_count", 3, 2)}


def test_binding_by_header_name(spark):
    rows = [("a", 1, "name,Id"), ("a", 2, "Ann,1"), ("b", 1, "ID,CITY,NAME,EXTRA"), ("b", 2, "2,Goa,Bo,x")]
    got = sorted(map(tuple, parse_lines(_lines(spark, rows), COLS).records.select(*COLS).collect()))
    assert got == [("1", "Ann", None), ("2", "Bo", "Goa")]


def test_null_tokens_are_exact(spark):
    rows = [("f", 1, "ID,NAME,CITY"), ("f", 2, 'NA,"null", NA'), ("f", 3, "N/A,Null,n/a")]
    got = {r.line_no: (r.ID, r.NAME, r.CITY) for r in
           parse_lines(_lines(spark, rows), COLS, null_tokens=("NA", "null", "N/A")).records.collect()}
    assert got == {2: (None, None, " NA"), 3: (None, "Null", "n/a")}


def test_other_delimiter(spark):
    rows = [("f", 1, "ID;NAME;CITY"), ("f", 2, '1;"a;b";c')]
    got = [tuple(r) for r in parse_lines(_lines(spark, rows), COLS, delimiter=";").records
           .select(*COLS).collect()]
    assert got == [("1", "a;b", "c")]


def test_other_quote_and_escape(spark):
    rows = [("f", 1, "ID,NAME,CITY"), ("f", 2, r"1,'a\'b, \\',c"), ("f", 3, r"2,'open\',c"), ("f", 4, '3,"x,y')]
    parsed = parse_lines(_lines(spark, rows), COLS, quote="'", escape="\\")
    assert sorted(map(tuple, parsed.records.select(*COLS).collect())) == [("1", "a'b, \\", "c"), ("3", '"x', "y")]
    assert [(r.line_no, r.reason) for r in parsed.malformed.collect()] == [(3, "unclosed_quote")]


def test_files_without_header_and_in_another_encoding(spark):
    folder = tempfile.mkdtemp(prefix="csvbare-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="latin-1") as f:
        f.write("7;Zoë\n8;Bo\n9\n")
    typed, parsed = read_typed(spark, folder, {"ID": "bigint", "NAME": "string"}, encoding="ISO-8859-1",
                               delimiter=";", header=False)
    assert sorted((r.line_no, r.ID, r.NAME) for r in typed.collect()) == [(1, 7, "Zoë"), (2, 8, "Bo")]
    assert [(r.line_no, r.found_fields) for r in parsed.malformed.collect()] == [(3, 1)]


def test_stored_lines_are_the_parsed_lines(spark, tmp_path):
    rows = [("f", 1, "ID,NAME,CITY"), ("f", 2, "1,a,b"), ("f", 3, "2,b"), ("f", 4, "")]
    parsed = parse_lines(_lines(spark, rows), COLS)
    kept = parsed.stored(str(tmp_path / "lines"))
    assert kept.records.collect() == parsed.records.collect() and kept.malformed.collect() == parsed.malformed.collect()


def test_lines_are_not_exchanged_by_file_name(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        records = parse_lines(_lines(spark, [("f", 1, "ID,NAME,CITY"), ("f", 2, "1,a,b")]), COLS).records
        plan = records._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "hashpartitioning(file_name" not in plan


def test_files_split_across_tasks_keep_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="csvfiles-")
    lines = ["ID,NAME,CITY"] + [f"{i},name{i},city{i % 7}" for i in range(1, 20001)]
    with open(os.path.join(folder, "big.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    with open(os.path.join(folder, "small.csv"), "w") as f:
        f.write("NAME,ID\r\nzed,-4\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        read = read_line_files(spark, folder)
        assert read.rdd.getNumPartitions() > 4
        got = {(os.path.basename(r.file_name), r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got[("big.csv", 1)] == "ID,NAME,CITY"
    assert all(got[("big.csv", i + 1)] == lines[i] for i in range(len(lines)))
    assert got[("small.csv", 2)] == "zed,-4"
    typed, _ = read_typed(spark, folder, {"ID": "bigint", "NAME": "string", "CITY": "string"})
    assert typed.where("NAME = 'zed'").first().ID == -4
    assert typed.count() == 20001


def test_inferred_read_forwards_options(spark):
    folder = tempfile.mkdtemp(prefix="csvinfer-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("ID;NAME\n007;x\n8;y\n")
    df = read_inferred(spark, folder, delimiter=";")
    assert df.columns == ["ID", "NAME"]
    assert sorted(r.ID for r in df.collect()) == [7, 8]


def test_text_after_a_closing_quote_and_last_carriage_returns(spark):
    """Java's ``$`` also stands before a last line break, and ``.`` stops at one."""
    rows = [("f", 1, "ID,NAME"), ("f", 2, '1,"x"\u0085y'), ("f", 3, '2,"x"\u2028y'), ("f", 4, '3,"x"\ry\r'), ("f", 5, "4,x\r\r"), ("f", 6, '"12\r",x'), ("f", 7, '5,"open\u2028')]
    parsed = parse_lines(_lines(spark, rows), ("ID", "NAME"))
    assert {r.line_no: r.NAME for r in parsed.records.collect()} == {2: "x\u0085y", 3: "x\u2028y", 4: "x\ry", 5: "x\r", 6: "x"}
    assert {r.line_no: r.ID for r in typed_records(parsed.records, ["ID"]).collect()} == {2: 1, 3: 2, 4: 3, 5: 4, 6: None}
    assert [(r.line_no, r.reason) for r in parsed.malformed.collect()] == [(7, "unclosed_quote")]
