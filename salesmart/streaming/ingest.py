"""Transactions read as a stream into published tables that equal those of a batch run.

Files land in any order, so the first copy of a transaction may arrive after a
re-sent one. Each micro-batch stores the ids of its own first copies, which are
the record of seen ids, and appends the cleaned rows of those that no earlier batch has
seen. A copy that comes before the one loaded so far takes its place: the new
row is appended, and the line number of the old one is listed as replaced.

All that a batch writes stands in folders of its batch id, and a mark is
written last; readers take marked batches only. A batch that is replayed after
a restart replaces its own folders: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from salesmart.operators import cleaning, mart
from salesmart.sources import raw as raw_source
from salesmart.sources.outputs import AGG_DAILY_SCHEMA, FACT_SCHEMA

RAW_TXN_DDL = ", ".join(f"{c} {t}" for c, t in raw_source.RAW_SCHEMAS["transactions"])


def _stream_path(raw_dir: str, name: str) -> str:
    """A path the file stream source accepts for raw table ``name``, a landing
    folder or a single file in any store: the source takes no file by its name,
    but all that an exact glob matches."""
    return f"{raw_dir.rstrip('/')}/{name}.parque[t]"


# What is kept of each first copy: enough to know it again.
COPY_DDL = "txn_id string, line_no long, landed_at timestamp_ntz"

# Bytes that a batch takes in at most, or one file: every batch looks up earlier ids, so
# their number follows the amount of data, not the number of files.
BATCH_BYTES = 1 << 30


def raw_transaction_stream(spark: SparkSession, raw_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw transactions as a stream of Parquet files, with null tokens as NULL."""
    stream = (
        spark.readStream.schema(RAW_TXN_DDL)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(_stream_path(raw_dir, "transactions"))
    )
    return cleaning.tokenize_transactions(stream)


class FirstCopies:
    """foreachBatch handler that loads the first copy of each transaction.

    ``rows`` names the published table of loaded rows, ``row_schema`` its
    columns; ``line_no`` is one of them.
    """

    rows: str
    row_schema: str | StructType
    # The ids that occur more than once so far (``_key``), when they are known and few.
    repeated: DataFrame | None = None

    def __init__(self, root: str, rates: DataFrame):
        self.root, self.rates = root.rstrip("/"), rates

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = cleaning.keep_first_by_unique_order(batch, "txn_id", "line_no")
        self.write(new.select("txn_id", "line_no", "landed_at"), "first_copies", batch_id)
        if self.last_batch(spark) >= 0:
            self.write(self.find_seen(spark, batch_id), "seen_again", batch_id)
            seen = self.seen_again(spark, batch_id).where(F.col("batch") == batch_id)
            new = new.join(seen.where("loaded <= line_no"), "line_no", "left_anti")
        self.write(self.load(cleaning.clean_first_copies(new, self.rates)), self.rows, batch_id)
        self.publish(spark, batch_id)
        self.write(spark.range(1), "published", batch_id)

    def find_seen(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The first copies of batch ``batch_id`` whose ids earlier batches had,
        with the line that was ``loaded`` before."""
        copies = self.table(spark, "first_copies", COPY_DDL, batch_id)
        if self.repeated is not None:
            copies = copies.join(self.repeated, F.col("txn_id").eqNullSafe(F.col("_key")), "left_semi")
        new = copies.where(F.col("batch") == batch_id).select("txn_id", "line_no")
        earlier = copies.where(F.col("batch") < batch_id).select(F.col("txn_id").alias("_id"), F.col("line_no").alias("_line"))
        seen = new.join(earlier, new["txn_id"].eqNullSafe(earlier["_id"]))
        return seen.groupBy("line_no").agg(F.min("_line").alias("loaded"))

    def load(self, staged: DataFrame) -> DataFrame:
        """The rows to append for new staged transactions."""
        raise NotImplementedError

    def publish(self, spark: SparkSession, batch_id: int) -> None:
        """Update what is published besides the rows themselves."""

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch={batch_id}")

    def table(self, spark: SparkSession, name: str, schema: str | StructType, last: int) -> DataFrame:
        """A table of this job up to batch ``last``, with the column ``batch``;
        empty before the first batch. Any other failure to read it is raised."""
        columns = spark.createDataFrame([], schema).schema.add("batch", LongType())
        try:
            return spark.read.schema(columns).parquet(f"{self.root}/{name}").where(F.col("batch") <= last)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            # Known to be empty when a join is planned, so the other side isn't shuffled.
            return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in columns])

    def seen_again(self, spark: SparkSession, last: int) -> DataFrame:
        """New first copies of ids that earlier batches had: ``line_no``, and
        the line that was ``loaded`` before."""
        return self.table(spark, "seen_again", "line_no long, loaded long", last)

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch that is published in full; -1 before the first."""
        marks = self.table(spark, "published", "id long", 1 << 62)
        return marks.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0]

    def replaced(self, spark: SparkSession, last: int) -> DataFrame:
        """``line_no`` of the rows whose place an earlier copy took, and the ``batch`` it came in."""
        return self.seen_again(spark, last).where("loaded > line_no").select(F.col("loaded").alias("line_no"), "batch")

    def current(self, spark: SparkSession, last: int) -> DataFrame:
        """The loaded rows that count after batch ``last``."""
        rows = self.table(spark, self.rows, self.row_schema, last)
        return rows.join(self.replaced(spark, last), "line_no", "left_anti")

    def touched(self, spark: SparkSession, batch_id: int, key: str) -> DataFrame:
        """The values of ``key`` whose rows batch ``batch_id`` changed."""
        rows = self.table(spark, self.rows, self.row_schema, batch_id)
        gone = self.replaced(spark, batch_id).where(F.col("batch") == batch_id).select("line_no")
        new = rows.where(F.col("batch") == batch_id)
        return new.select(key).union(rows.join(gone, "line_no", "left_semi").select(key)).distinct()


def static_dimensions(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    return {
        "products": cleaning.stage_products(raw_source.read_raw_table(spark, raw_dir, "products")),
        "customers": cleaning.stage_customers(raw_source.read_raw_table(spark, raw_dir, "customers")),
        "country_region": cleaning.load_region_map(raw_source.read_region_map_text(spark, raw_dir)),
    }


class FactTable(FirstCopies):
    """The transaction fact table, to which each batch appends."""

    rows = "fact_transactions"
    row_schema = StructType([StructField("line_no", LongType()), *FACT_SCHEMA.fields])

    def __init__(self, root: str, rates: DataFrame, dims: dict[str, DataFrame]):
        super().__init__(root, rates)
        self.dims = dims

    def load(self, staged: DataFrame) -> DataFrame:
        dims = self.dims
        rows = mart.enrich(staged, dims["products"], dims["customers"], dims["country_region"])
        return rows.select("line_no", *mart.FACT_COLUMNS)

    def result(self, spark: SparkSession) -> DataFrame:
        """The fact table as published so far."""
        return self.current(spark, self.last_batch(spark)).select(*mart.FACT_COLUMNS)


class AggDaily(FactTable):
    """The daily aggregate. Each batch publishes the dates anew whose rows it
    changed, so late rows count for their own date."""

    def publish(self, spark: SparkSession, batch_id: int) -> None:
        self.write(self.touched(spark, batch_id, "date"), "agg_dates", batch_id)
        dates = self.table(spark, "agg_dates", "date date", batch_id).where(F.col("batch") == batch_id)
        rows = self.current(spark, batch_id).join(dates, "date", "left_semi")
        self.write(mart.build_agg_daily(rows), "agg_daily", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """The aggregate as published so far: of each date the last version."""
        last = self.last_batch(spark)
        newest = self.table(spark, "agg_dates", "date date", last).groupBy("date").agg(F.max("batch").alias("batch"))
        versions = self.table(spark, "agg_daily", AGG_DAILY_SCHEMA, last)
        return versions.join(newest, ["date", "batch"], "left_semi").select(*AGG_DAILY_SCHEMA.names)


def run_stream(
    spark: SparkSession,
    raw_dir: str,
    sink: FirstCopies,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    batch_bytes: int = BATCH_BYTES,
):
    """Start the stream into ``sink``; with ``available_now`` process all
    available input and stop."""
    stream = raw_transaction_stream(spark, raw_dir, batch_bytes)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def run_fact_ingest(spark: SparkSession, raw_dir: str, root: str, checkpoint_dir: str, **kw) -> FactTable:
    """Ingest transactions under ``root``; the result is the fact table."""
    sink = FactTable(root, raw_source.read_rates(spark, raw_dir), static_dimensions(spark, raw_dir))
    run_stream(spark, raw_dir, sink, checkpoint_dir, **kw)
    return sink


def run_agg_daily(spark: SparkSession, raw_dir: str, root: str, checkpoint_dir: str, **kw) -> AggDaily:
    """Maintain agg_daily from the stream: late rows update their own date
    however late they land; re-sent copies never count."""
    sink = AggDaily(root, raw_source.read_rates(spark, raw_dir), static_dimensions(spark, raw_dir))
    run_stream(spark, raw_dir, sink, checkpoint_dir, **kw)
    return sink
