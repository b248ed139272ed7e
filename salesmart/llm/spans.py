"""Where patterns match in a text, with built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
CONTEXT = 24  # characters kept on either side of a match
SPAN = "array<struct<kind:string,start:int,end:int,match:string,before:string,after:string>>"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), then)[0]


def sums_before(numbers: Column) -> Column:
    """For each number the sum of those before it. Whole blocks are summed
    first, so a long array doesn't take quadratic time."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(numbers) / BLOCK).cast("int")),
        lambda b: total(F.slice(numbers, b * BLOCK + 1, BLOCK)),
    )
    block = lambda i: F.floor(i / BLOCK).cast("int")
    return let(
        blocks,
        lambda s: F.transform(
            numbers,
            lambda _, i: total(F.slice(s, 1, block(i))) + total(F.slice(numbers, block(i) * BLOCK + 1, i % BLOCK)),
        ),
    )


def matches(text: Column, kind: str, pattern: str, needs: Column | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern``, in order: kind, start
    and end in code points, the match and what stands beside it. ``needs`` is
    a cheap condition without which nothing can match."""

    def placed(x: Column) -> Column:
        steps = F.zip_with(x["between"], x["found"], lambda a, b: F.length(a) + F.coalesce(F.length(b), F.lit(0)))
        return let(
            F.struct(x["between"].alias("between"), x["found"].alias("found"), let(steps, sums_before).alias("at")),
            lambda y: F.transform(
                y["found"],
                lambda m, i: let(
                    y["at"][i] + F.length(y["between"][i]),
                    lambda start: F.struct(
                        F.lit(kind).alias("kind"),
                        start.alias("start"),
                        (start + F.length(m)).alias("end"),
                        m.alias("match"),
                        F.right(y["between"][i], F.lit(CONTEXT)).alias("before"),
                        F.left(y["between"][i + 1], F.lit(CONTEXT)).alias("after"),
                    ),
                ),
            ),
        )

    cut = F.struct(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    there = text.rlike(pattern) if needs is None else needs & text.rlike(pattern)
    return F.when(there, let(cut, placed)).otherwise(F.array().cast(SPAN))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def apart(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``."""
    return F.filter(
        spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"]))
    )


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def by_start(spans: Column, kinds: Sequence[str]) -> Column:
    """Sorted by start, then by kind in the order of ``kinds``."""
    order = F.array(*map(F.lit, kinds))
    ranked = F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s.alias("span")),
    )
    return F.transform(F.array_sort(ranked), lambda r: r["span"])
