"""Published outputs as versions, of which readers always see a whole one.

Each publication writes into a folder of its own that nothing overwrites, and is
then entered in a list, to which rows are only added. The last entry is the
current version. So during a publication, and after one that failed, readers find
the version before it, and any earlier one can be read again or made current.

Versions that are published together share their fact rows: each row is written
once, with the first version that holds it (``since``) and the first later one that
doesn't (``until``), so that the space needed doesn't grow with their number.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from salesmart.sources.outputs import AGG_DAILY_SCHEMA, FACT_SCHEMA, read_csv_table, read_outputs, write_csv_table

ENTRY = "number long, version date, folder string, facts string"
SPAN = ("since", "until")
SHARED_SCHEMA = StructType([*FACT_SCHEMA.fields, *(StructField(c, DateType()) for c in SPAN)])


def holds(version: date) -> Column:
    """Whether a row with ``since`` and ``until`` belongs to ``version``."""
    return (F.col("since") <= F.lit(version)) & (F.col("until").isNull() | (F.col("until") > F.lit(version)))


class UnknownVersion(LookupError):
    """No version of this date was published."""


class MartVersions:
    """The versions of the fact table and the daily aggregate under ``root``.
    One job at a time may publish; any number may read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def entries(self) -> DataFrame:
        """All publications: their number, version and folder, and that of shared fact rows."""
        try:
            return self.spark.read.schema(ENTRY).parquet(f"{self.root}/published")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ENTRY)

    def _last(self, version: date | None = None):
        entries = self.entries() if version is None else self.entries().where(F.col("version") == F.lit(version))
        entry = entries.orderBy(F.desc("number")).first()
        if entry is None:
            raise UnknownVersion(f"{version or 'no version'} under {self.root}")
        return entry

    def _enter(self, version: date, folder: str, facts: str | None) -> None:
        number = self.entries().agg(F.coalesce(F.max("number"), F.lit(0)) + 1).first()[0]
        entry = self.spark.createDataFrame([(number, version, folder, facts)], ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/published")

    def share(self, facts: DataFrame) -> str:
        """Write fact rows with ``since`` and ``until`` for several versions;
        returns their folder for ``publish``."""
        folder = f"facts/{uuid.uuid4().hex}"
        write_csv_table(facts, f"{self.root}/{folder}", SPAN)
        return folder

    def shared(self, facts: str) -> DataFrame:
        """The rows that ``share`` wrote."""
        return read_csv_table(self.spark, f"{self.root}/{facts}", SHARED_SCHEMA)

    def publish(self, version: date, write: Callable[[str], object], facts: str | None = None) -> None:
        """Make what ``write`` writes into the given folder the outputs of
        ``version``, and current. A version that was published before is replaced
        for readers; the others stay as they are. With ``facts``, a folder from
        ``share``, the fact table is read from there and ``write`` writes the rest."""
        folder = f"versions/{version}-{uuid.uuid4().hex}"
        write(f"{self.root}/{folder}")
        self._enter(version, folder, facts)

    def open(self, version: date | None = None) -> dict[str, DataFrame]:
        """The outputs of ``version``, or the current ones."""
        entry = self._last(version)
        folder = f"{self.root}/{entry['folder']}"
        if entry["facts"] is None:
            return read_outputs(self.spark, folder)
        return {
            "fact_transactions": self.shared(entry["facts"]).where(holds(entry["version"])).drop(*SPAN),
            "agg_daily": read_csv_table(self.spark, f"{folder}/agg_daily", AGG_DAILY_SCHEMA),
        }

    def current(self) -> date:
        """The date of the current version."""
        return self._last()["version"]

    def restore(self, version: date) -> None:
        """Make an earlier version the current one again; nothing is copied."""
        entry = self._last(version)
        self._enter(version, entry["folder"], entry["facts"])
