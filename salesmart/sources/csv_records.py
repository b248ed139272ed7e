"""CSV extracts of any size, read by many tasks even where quoted fields hold
line breaks.

Spark splits a CSV file into blocks only if every line is a record. Where some
aren't, the quotes tell which lines belong together: a line with an odd number
of them begins or ends a record of several lines. These lines are numbered over
all blocks and paired, which needs one small row for each. Only the lines of such
records are brought together; all others stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.operators.util import materialize

# Text stays as it is: no trimming, and only an unquoted empty cell is missing.
OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
QUOTED_FIELD = r'(^|,)"[^"]*"(?=,|\r?$)'
SPLIT = ["_file", "_block"]


def _reader(spark: SparkSession, multi_line: bool) -> DataFrameReader:
    return spark.read.options(**OPTIONS).option("header", True).option("multiLine", multi_line)


def _offsets(rows: DataFrame, *more: Column) -> DataFrame:
    """How many ``rows`` come before each split: one row a split, which is broadcast,
    so the rows stay where they are read."""
    before = Window.orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*SPLIT).agg(F.count(F.lit(1)).alias("_rows"), *more)
    return F.broadcast(counts.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))


def _with_split(scan: DataFrame) -> DataFrame:
    return scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )


def _numbered(scan: DataFrame, name: str) -> DataFrame:
    """The rows of a scan with their split and their number in file order."""
    rows = _with_split(scan)
    offsets = _offsets(rows, F.min("_id").alias("_first_id"))
    number = (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).cast("long")
    return rows.join(offsets, SPLIT).withColumn(name, number).drop("_before", "_id", "_first_id")


def with_file_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number the rows of a file scan 1, 2, ... in file order, as ``name``.

    For extracts that carry no line number. Must be applied directly to the
    scan. Each input split is identified by its file and start offset; rows of
    one split are read in file order with consecutive row ids. Per-split row
    counts (a small table: one row per split) are prefix-summed into offsets,
    and a row's number is its split's offset plus its position in the split.
    Nothing is sorted globally and no window spans all rows.
    """
    return _numbered(df, name).drop(*SPLIT)


def _rank(rows: DataFrame, order: str, name: str) -> DataFrame:
    """Number some of the lines 1, 2, ... by ``order``; windows span one split."""
    place = F.row_number().over(Window.partitionBy(*SPLIT).orderBy(order))
    ranked = rows.withColumn("_place", place).join(_offsets(rows), SPLIT)
    return ranked.withColumn(name, (F.col("_before") + F.col("_place")).cast("long")).drop("_before", "_place")


def _complete(text: Column) -> Column:
    """Whether every quote in the text belongs to a field that is quoted as a whole."""
    single = F.replace(text, F.lit('""'), F.lit(""))
    return ~F.contains(F.regexp_replace(single, QUOTED_FIELD, "$1"), F.lit('"'))


def _odd(text: Column) -> Column:
    return F.length(F.regexp_replace(text, '[^"]+', "")) % 2 == 1


def _joined_records(lines: DataFrame) -> DataFrame | None:
    """``_file, _block, _line, _text`` of each record, or ``None`` if the quotes
    of some line don't tell what belongs together."""
    quote, none, value = F.lit('"'), F.lit(""), F.col("value")
    ends = _rank(lines.where(_odd(value)), "_line", "_nth")
    begins = F.col("_nth") % 2 == 1
    fits = F.when(begins, _complete(F.concat(value, quote))).otherwise(_complete(F.concat(quote, value)))
    ends = materialize(ends.select("_line", F.floor((F.col("_nth") + 1) / 2).alias("_pair"), fits.alias("_fits")))
    checked = ends.agg(F.count(F.lit(1)).alias("n"), F.bool_and("_fits").alias("fit")).first()
    if checked["n"] % 2 or checked["fit"] is False:
        return None
    pairs = ends.groupBy("_pair").agg(F.min("_line").alias("_first"), F.max("_line").alias("_last"))
    parts = pairs.select("_first", "_last", F.explode(F.sequence("_first", "_last")).alias("_line"))
    # Within its record, a line continues a quoted field, leaves one open, or both.
    placed = lines.join(parts, "_line", "left")
    before = F.when(F.col("_line") > F.col("_first"), quote).otherwise(none)
    after = F.when(F.col("_line") < F.col("_last"), quote).otherwise(none)
    if placed.agg(F.bool_and(_complete(F.concat(before, value, after)))).first()[0] is False:
        return None
    alone = lines.join(parts, "_line", "left_anti").select(*SPLIT, "_line", value.alias("_text"))
    pieces = F.array_sort(F.collect_list(F.struct("_line", "value", *SPLIT)))
    together = lines.join(parts, "_line").groupBy("_first").agg(pieces.alias("_pieces"))
    text = F.array_join(F.transform("_pieces", lambda p: p["value"]), "\n")
    return alone.union(
        together.select(*(F.col("_pieces")[0][c].alias(c) for c in SPLIT), F.col("_first"), text)
    )


def read_csv(spark: SparkSession, path: str, number: str | None = None, whole_bytes: int = 64 << 20) -> DataFrame:
    """A CSV file or folder with header rows, all columns as text.

    ``number`` names a column for the position in file order, unless the files
    have it. Lines end with a line feed, with or without a carriage return. Files
    of up to ``whole_bytes`` are read whole, one task each. Longer ones are split;
    only if a quote stands inside an unquoted field, or a quoted one never ends, are
    they read whole too, since a block then doesn't tell where its records begin.
    """
    whole = _reader(spark, True).csv(path)
    if number in whole.columns:
        number = None
    in_order = lambda df: with_file_order(df, number) if number else df
    longest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
    if (longest or 0) <= whole_bytes:
        return in_order(whole)
    scan = spark.read.option("lineSep", "\n").text(path)
    if scan.where(~_complete(F.col("value"))).isEmpty():
        return in_order(_reader(spark, False).schema(whole.schema).csv(path))
    lines = _numbered(scan, "_line")
    records = _joined_records(lines)
    if records is None:
        return in_order(whole)
    headers = lines.where("_block = 0").groupBy("_file").agg(F.min("_line").alias("_line"))
    records = records.join(headers.select("_line"), "_line", "left_anti")
    records = records.withColumn("_text", F.regexp_replace("_text", r"\r\z", "")).where("_text <> ''")
    if number:
        records = _rank(records, "_line", number)
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in whole.columns)
    cells = F.from_csv("_text", F.lit(schema), {**OPTIONS, "multiLine": "true"})
    kept = [number] if number else []
    return records.select(cells.alias("_cells"), *kept).select("_cells.*", *kept)
