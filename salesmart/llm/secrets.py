"""Secrets in texts, found with built-in SQL functions only.

Patterns find assignments, access keys and long hexadecimal strings. Any other
long token is judged by two Markov models of its characters, one trained on
random strings and one on ordinary identifiers: the ratio of the two
likelihoods tells which of them wrote it.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.spans import apart, by_start, count, let, listed, matches

KINDS = ("assign", "access", "hex", "random")

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
# Tokens long enough to judge, with a digit and a letter; white space, dots or quotes
# part them. UUIDs name things and are no secrets.
UUID = "[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![A-Za-z0-9+/_=-])"
TOKEN = (
    rf"(?<![A-Za-z0-9+/_=-])(?!{UUID})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])"
    "[A-Za-z0-9+/_=-]{16,}+"
)
KEYWORDS = ("password", "passwd", "secret", "token", "api")

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
STATES = len(ALPHABET) + 1  # the last stands for any other character
# Parts of the identifiers that the ordinary model learns from: words of English,
# German, French and Spanish, with the endings and clusters that are common there.
WORDS = (
    "user order item account payment customer address status count total index value name date time report file "
    "image page content section chapter version update delete create insert select table column group number list "
    "map key set get default config option service client server request response session handler manager "
    "how what which build backup final main test java com example source package download article blog news "
    "think through right world light school young because python spark cluster quick week jazz proxy query "
    "gesellschaft versicherung rechts schutz schiff fahrt dampf donau kraft werk zeitung wirtschaft straße "
    "schule sprache zwischen geschichte entwicklung möglichkeit haupt bahnhof arbeits platz stück verkehr "
    "bibliothèque maison travail jour nouveau quelque toujours beaucoup gouvernement entreprise développement "
    "livre rouge chaque voyage histoire connaissance "
    "ciudad trabajo tiempo desarrollo gobierno empresa siempre mucho nuevo historia biblioteca conocimiento "
    "lluvia pequeño viaje izquierda"
).split()
FALSE_ALARMS = 0.001


def examples(spark: SparkSession, rows: int = 20_000) -> DataFrame:
    """``id, text, label``: random strings (1) in hexadecimal, base 64 and capital
    letters, and names put together from common words and numbers (0): snake, kebab
    and camel case, capitals, paths with a date, and compound words. ``rows`` bounds
    the sample."""
    pick = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    word = lambda salt: F.element_at(F.array(*map(F.lit, WORDS)), pick(salt, len(WORDS)) + 1)
    digest = F.sha2(F.col("id").cast("string"), 512)
    base64 = F.base64(F.unhex(digest))
    form = lambda *texts: F.element_at(F.array(*texts), pick("form", len(texts)) + 1)
    size = 16 + pick("size", 30)
    random = F.substring(form(digest, base64, base64, F.regexp_replace(base64, "[+/=]", ""), F.upper(digest)), F.lit(1), size)
    parts = [word(k) for k in "abcd"]
    number = pick("n", 3000).cast("string")
    month = F.lpad((pick("month", 12) + 1).cast("string"), 2, "0")
    identifier = form(
        F.concat_ws("_", *parts, number),
        F.concat_ws("-", *parts, number),
        F.concat(parts[0], *map(F.initcap, parts[1:]), number),
        F.upper(F.concat_ws("_", *parts, number)),
        F.concat_ws("/", parts[0], (2000 + pick("year", 40)).cast("string"), month, F.concat_ws("-", *parts[1:])),
        F.concat(F.initcap(parts[0]), *parts[1:], number),
        F.concat_ws("/", *parts[:3], F.concat(F.initcap(parts[3]), F.initcap(parts[0]), number)),
    )
    label = (F.col("id") % 2).cast("int")
    return spark.range(rows).select("id", F.when(label == 1, random).otherwise(identifier).alias("text"), label.alias("label"))


def states(text: Column) -> Column:
    """The number of each character in the alphabet."""
    place = lambda c: F.call_function("locate", c, F.lit(ALPHABET))
    return F.transform(
        F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.pmod(place(c) - 1, F.lit(STATES))
    )


def ratio(text: Column, weights: Column) -> Column:
    """Log-likelihood ratio of a text's character pairs; over 0: random. It adds
    up over the pairs, so a short text needs clearer signs than a long one."""
    return let(
        states(text),
        lambda s: F.aggregate(
            F.sequence(F.lit(1), F.size(s) - 1), F.lit(0.0), lambda a, i: a + weights[s[i - 1] * STATES + s[i]]
        ),
    )


@cache
def _model(application: str) -> tuple[list[float], float]:
    """The weight of each character pair, and the ratio that all but
    ``FALSE_ALARMS`` of the held-out identifiers stay below."""
    rows = examples(SparkSession.active())
    held_out = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(4)) == 0
    s = F.col("s")
    pairs = (
        rows.where(~held_out)
        .select("label", states(F.col("text")).alias("s"))
        .select("label", F.explode(F.transform(F.sequence(F.lit(1), F.size(s) - 1), lambda i: s[i - 1] * STATES + s[i])).alias("pair"))
    )
    seen = [[0.5] * STATES**2, [0.5] * STATES**2]
    for label, pair, n in pairs.groupBy("label", "pair").count().collect():  # at most two for each pair of characters
        seen[label][pair] += n
    logs = []
    for counts in seen:
        totals = [sum(counts[k : k + STATES]) for k in range(0, STATES**2, STATES)]
        logs.append([math.log(n / totals[k // STATES]) for k, n in enumerate(counts)])
    weights = [a - b for a, b in zip(logs[1], logs[0], strict=True)]
    ordinary = rows.where(held_out & (F.col("label") == 0)).select(ratio(F.col("text"), F.lit(weights)).alias("r"))
    return weights, max(0.0, ordinary.agg(F.percentile("r", F.lit(1 - FALSE_ALARMS))).first()[0])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, certain, spans`` for each row of ``docs`` (``doc_id, text``):
    the spans that patterns find, and these with the tokens that look random
    (kind ``random``), by start.

    Random tokens overlap no other span. Starts and ends count code points.
    Null and empty texts have no spans; repeated rows and null ids are kept;
    further columns are ignored.
    """
    weights, least = _model(docs.sparkSession.sparkContext.applicationId)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def found(t: Column) -> Column:
        small, hinted = F.lower(t), F.lit(False)
        for word in KEYWORDS:
            hinted = hinted | F.contains(small, F.lit(word))
        named = F.filter(
            matches(t, "assign", ASSIGN, hinted), lambda s: F.length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 8
        )
        certain = F.concat(named, matches(t, "access", ACCESS, F.contains(t, F.lit("AKIA"))), matches(t, "hex", HEX))
        return F.struct(certain.alias("certain"), matches(t, "random", TOKEN).alias("tokens"))

    def judged(x: Column) -> Column:
        random = F.filter(apart(x["tokens"], x["certain"]), lambda s: ratio(s["match"], F.lit(weights)) > least)
        spans = F.when(F.size(x["tokens"]) == 0, x["certain"]).otherwise(F.concat(x["certain"], random))
        return F.struct(by_start(x["certain"], KINDS).alias("certain"), by_start(spans, KINDS).alias("spans"))

    return docs.select("doc_id", let(let(text, found), judged).alias("_found")).select(
        "doc_id", "_found.certain", "_found.spans"
    )


def summary(found: DataFrame) -> DataFrame:
    """Counts of the certain spans by kind, their checksum and all spans as text."""
    return found.select(
        "doc_id",
        *(count(F.col("certain"), k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
