"""CSV extracts read in many blocks, compared with the rows they were written from."""

from __future__ import annotations

import csv

import pytest

from salesmart.sources.csv_records import read_csv

CELLS = ["a", "x,y", 'say ""hi""', "two\nlines", '"q"\n\n",end"\n', "", "  padded ", "a\r\nb", '"', "é\n,"]


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([["id", "text", "n"], *rows])


def read(spark, path):
    df = read_csv(spark, str(path), "line_no", whole_bytes=0)
    return df, [(r["id"], r["text"] or "", r["n"]) for r in df.orderBy("line_no").collect()]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_over_many_blocks(spark, small_blocks, tmp_path, end):
    rows = [(f"T{i}", CELLS[i * i % 97 % len(CELLS)], str(i)) for i in range(6000)]
    (tmp_path / "t.csv").mkdir()
    write(tmp_path / "t.csv" / "a.csv", rows[:4000], end)
    write(tmp_path / "t.csv" / "b.csv", rows[4000:], end)
    df, got = read(spark, tmp_path / "t.csv")
    assert got == rows
    assert sorted(r["line_no"] for r in df.select("line_no").collect()) == list(range(1, len(rows) + 1))
    blocks = spark.read.text(str(tmp_path / "t.csv")).select("_metadata.file_path", "_metadata.file_block_start")
    assert blocks.distinct().count() > 4


def test_plain_lines_are_split_without_joining(spark, small_blocks, tmp_path):
    rows = [(f"T{i}", 'x,"y"', str(i)) for i in range(4000)]
    write(tmp_path / "t.csv", rows)
    assert read(spark, tmp_path / "t.csv")[1] == rows
    assert read_csv(spark, str(tmp_path / "t.csv"), whole_bytes=0).rdd.getNumPartitions() > 1


@pytest.mark.parametrize("odd", ['1,monitor 19",5', '1,a 5" pipe,5', '1,5" by 6" by 7",5'])
def test_quotes_in_unquoted_fields_keep_their_rows(spark, small_blocks, tmp_path, odd):
    lines = [f'{i},"two\nlines",{i}' for i in range(2000)]
    (tmp_path / "t.csv").write_text("\n".join(["id,text,n", *lines[:1000], odd, *lines[1000:]]) + "\n")
    got = read(spark, tmp_path / "t.csv")[1]
    assert len(got) == 2001
    assert got[1000] == tuple(odd.split(","))


def test_only_a_header_or_nothing(spark, tmp_path):
    write(tmp_path / "t.csv", [])
    df, got = read(spark, tmp_path / "t.csv")
    assert got == [] and df.columns == ["id", "text", "n", "line_no"]


def test_numbered_rows_are_not_shuffled(spark, tmp_path, capsys):
    write(tmp_path / "t.csv", [(f"T{i}", "x", str(i)) for i in range(50)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read_csv(spark, str(tmp_path / "t.csv"), "line_no").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
