"""Null tokens: text values that stand for a missing value in the raw extracts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The default missing-value markers of the raw extracts (exact, case-sensitive,
# whole-cell matches; no trimming). These are the pandas read_csv defaults.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The short list used for the country-to-region map, which is read verbatim so
# that the region label "NA" (North America) survives.
REGION_NULL_TOKENS: tuple[str, ...] = ("", "NULL", "N/A", "n/a", "NaN")


def nullify(col: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """``col`` with any exact token turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(list(tokens)), c)


def nullify_tokens(
    df: DataFrame,
    tokens: Iterable[str] = NULL_TOKENS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Turn null tokens into NULL in every string column (or in ``columns``).

    One projection, so it stays inside a single whole-stage-codegen span.
    """
    toks = list(tokens)
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(
        *[
            nullify(F.col(f"`{name}`"), toks).alias(name) if name in targets else F.col(f"`{name}`")
            for name in df.columns
        ]
    )
