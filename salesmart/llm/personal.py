"""Personal data in texts, found with built-in SQL functions only.

Strict patterns find what is certain. Generators with high recall propose
further spans, which may overlap: spelled-out e-mail addresses, telephone
numbers without a country code, card numbers with a wrong digit. Boosted trees
judge these by their format and the words beside them, and a threshold for each
kind, set on held-out examples, selects what is reported.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import boosting
from salesmart.llm.spans import SPAN, apart, by_start, count, digits, let, listed, matches

KINDS = ("email", "ip", "card", "phone")

# The strict patterns, written so that no text takes quadratic time: a match can
# only begin where a run of fitting characters begins or the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# The generators of further candidates, with the kind each proposes.
SPELLED_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?(?:\(dot\)|\[dot\]|(?<= )dot(?= )) ?[A-Za-z0-9_%+-]++){0,3}+ ?(?:@|\(at\)|\[at\]| at ) ?[A-Za-z0-9-]++"
    r"(?: ?(?:\.|\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]++)++"
)
# Runs of 7 to 15 digits, with or without separators and brackets.
LOCAL_PHONE = r"(?<![0-9.+-])\(?[0-9](?:[ .-]?[()]?[ .-]?[0-9]){6,14}+(?![.-]?[0-9])"

# Words that stand beside personal data, by kind, and beside other numbers. They
# are hints among others: the examples hold both kinds of numbers with and without them.
CUES = {
    "email": "e-?mail|contact|write|address|reach",
    "card": "card|visa|credit|payment|pay|amex|master",
    "phone": "tel|phone|call|mobile|fax|cell|contact|ring|reach|dial|number is|text me",
}
DOUBTS = "version|page|order|isbn|date|invoice|total|sum|build|serial|chapter|part|item|room|id|no|population"
DATE = r"^(?:(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}[ ./-][0-9]{1,2}|[0-9]{1,2}[ ./-][0-9]{1,2}[ ./-](?:19|20)[0-9]{2})$"
THOUSANDS = r"^[0-9]{1,3}(?:([ .])[0-9]{3})(?:\1[0-9]{3})+$"
DOMAIN = r"\b(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at)$"
FEATURES = (
    "length", "digits", "separators", "groups", "dots", "cue", "doubt", "marked", "starts_zero", "sentence", "joined",
    "date", "thousands", "domain", "last_group",
)
PRECISION = 0.98


def luhn(number: Column) -> Column:
    """Whether the checksum of a string of digits holds."""
    turned = F.reverse(number)
    value = F.aggregate(
        F.sequence(F.lit(1), F.length(number)),
        F.lit(0),
        lambda total, i: total
        + F.when(i % 2 == 1, F.substring(turned, i, F.lit(1)).cast("int")).otherwise(
            F.substring(F.translate(turned, "0123456789", "0246813579"), i, F.lit(1)).cast("int")
        ),
    )
    return value % 10 == 0


def strict(text: Column) -> Column:
    """All certain spans, by kind and start."""
    small = lambda part: F.length(F.regexp_replace(part, "^0+", "")) <= 3
    fits = lambda part: small(part) & (F.right(part, F.lit(3)).cast("int") <= 255)
    return F.concat(
        matches(text, "email", EMAIL, F.contains(text, F.lit("@"))),
        F.filter(matches(text, "ip", IP), lambda s: F.forall(F.split(s["match"], r"\."), fits)),
        F.filter(matches(text, "card", CARD), lambda s: luhn(digits(s["match"]))),
        F.filter(
            matches(text, "phone", PHONE, F.contains(text, F.lit("+"))),
            lambda s: F.length(digits(s["match"])).between(9, 15),
        ),
    )


def candidates(text: Column) -> Column:
    """What may be personal data; spans may overlap."""
    signs = [F.contains(text, F.lit(sign)) for sign in ("@", " at ", "(at)", "[at]")]
    spelled = signs[0] | signs[1] | signs[2] | signs[3]
    return F.concat(
        matches(text, "email", SPELLED_EMAIL, spelled),
        matches(text, "card", CARD),
        matches(text, "phone", LOCAL_PHONE),
    )


def features(span: Column) -> list[Column]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    match, number = span["match"], digits(span["match"])
    beside = F.lower(F.concat(span["before"], F.lit(" "), span["after"]))
    cue = F.lit(False)
    for kind, words in CUES.items():
        cue = cue | ((span["kind"] == kind) & beside.rlike(rf"\b(?:{words})"))
    return [
        c.cast("double")
        for c in (
            F.length(match),
            F.length(number),
            F.length(F.regexp_replace(match, r"[^ ().-]", "")),
            F.size(F.split(F.trim(F.regexp_replace(match, "[^0-9]+", " ")), " ")),
            F.length(F.regexp_replace(match, r"[^.]", "")),
            cue,
            beside.rlike(rf"\b(?:{DOUBTS})\b"),
            match.rlike(r"@|\(at\)|\[at\]|\(dot\)|\[dot\]"),
            number.startswith("0"),
            match.rlike(r"\. "),
            span["before"].rlike("[A-Za-z_/=]$|[0-9] ?$") | span["after"].rlike("^[A-Za-z_/=]|^ ?[0-9]"),
            match.rlike(DATE),
            match.rlike(THOUSANDS),
            match.rlike(DOMAIN),
            F.length(F.regexp_extract(match, "[0-9]+$", 0)),
        )
    ]


def examples(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """``text, label, of_kind``: made-up sentences, half of them with personal
    data of one kind in a form that the strict patterns miss, half with numbers
    and words that look alike. ``rows`` bounds the sample."""
    pick = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    number = lambda salt, size: F.lpad(pick(salt, 10**size).cast("string"), size, "0")
    one_of = lambda salt, *texts: F.element_at(F.array(*map(F.lit, texts)), pick(salt, len(texts)) + 1)
    together = lambda sep, first, *rest: F.concat(first, *(x for r in rest for x in (sep, r)))
    name = one_of("n", "anna", "j.smith", "info", "omar_k", "li.wei", "sales", "maria77")
    host = one_of("h", "example", "mail", "firm", "school", "shop-one")
    end = one_of("e", "com", "org", "net", "de")
    card = together(one_of("c", " ", "-", ""), number("1", 4), number("2", 4), number("3", 4), number("4", 4))
    local = F.element_at(
        F.array(
            together(one_of("s", " ", "-", ".", ""), number("5", 3), number("6", 3), number("7", 4)),
            F.concat(F.lit("0"), number("5", 2), one_of("s", " ", "-"), number("8", 7)),
            F.concat(F.lit("0"), number("5", 3), one_of("s", " ", "-", "/"), number("8", 7)),
            F.concat(number("5", 3), one_of("s", " ", "-"), number("7", 4)),
            F.concat(F.lit("("), number("5", 3), one_of("s", ")", ") "), number("6", 3), F.lit("-"), number("7", 4)),
        ),
        pick("form", 5) + 1,
    )
    two = lambda salt, most: F.lpad((pick(salt, most) + 1).cast("string"), 2, "0")
    year = (1950 + pick("year", 100)).cast("string")
    other = F.element_at(
        F.array(
            together(one_of("s", "-", ".", " "), year, two("month", 12), two("day", 28)),
            together(one_of("s", "-", ".", " "), two("day", 28), two("month", 12), year),
            together(one_of("s", " ", "."), (pick("5", 900) + 1).cast("string"), number("6", 3), number("7", 3)),
            number("8", 8),
        ),
        pick("other", 4) + 1,
    )
    mailbox = F.concat(name, F.when(pick("two", 3) == 0, F.concat(one_of("d", " (dot) ", " [dot] ", " dot ", "."), one_of("m", "smith", "lopez", "k"))).otherwise(""))
    yes = F.element_at(
        F.array(
            F.concat(one_of("a", "write to ", "mail ", "contact ", "ask ", "it is ", ""), mailbox, one_of("t", " (at) ", " [at] ", " at ", " @ "), host, one_of("d", " (dot) ", " [dot] ", " dot ", "."), end),
            F.concat(one_of("b", "card ", "visa no. ", "credit card: ", "pay with ", "my card is "), card),
            F.concat(one_of("f", "tel. ", "call ", "phone: ", "mobile ", "my number is ", "ring anna on ", "reach us on ", "text me: ", "dial "), local),
        ),
        pick("kind", 3) + 1,
    )
    no = F.element_at(
        F.array(
            F.concat(one_of("a", "look at ", "he pointed at ", "they met at ", "write to us at ", "contact him at "), host, one_of("d", " dot by ", ". ", ". "), one_of("e", "and", "dot", "line", "Then", "It", "At", "de", "es")),
            F.concat(one_of("b", "order ", "serial ", "item ", ""), card),
            F.concat(one_of("f", "version ", "date ", "total ", "page ", "", "call me: ", "phone him by ", "population ", "the call of "), other),
            F.concat(one_of("f", "isbn ", "build ", "part ", "call id_", "sum of ", "order ", "invoice "), local),
        ),
        pick("kind", 4) + 1,
    )
    label = (F.col("id") % 2).cast("double")
    return spark.range(rows).select(
        "id",
        F.concat(F.lit("and then "), F.when(label == 1, yes).otherwise(no), F.lit(" was there")).alias("text"),
        label.alias("label"),
        one_of("kind", "email", "card", "phone").alias("of_kind"),
    )


@cache
def _model(application: str) -> tuple[list, dict[str, float]]:
    """Trees, and for each kind the least probability at which the held-out
    examples keep ``PRECISION`` (over 1 if none does)."""
    spark = SparkSession.active()
    rows = examples(spark).select("id", "label", "of_kind", F.explode(candidates(F.col("text"))).alias("span"))
    # Part of a card number may look like a telephone number, but isn't one.
    rows = rows.withColumn("label", F.when(F.col("span.kind") == F.col("of_kind"), F.col("label")).otherwise(0.0))
    rows = rows.select("id", "label", "span.kind", *(f.alias(n) for n, f in zip(FEATURES, features(F.col("span")), strict=True)))
    held_out = F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(3)) == 0
    trees = boosting.train(rows.where(~held_out), FEATURES)
    score = F.ceil(boosting.probability(trees, [F.col(n) for n in FEATURES]) * 1000) / 1000
    cuts: dict[str, float] = {}
    best = rows.where(held_out).groupBy("kind", score.alias("p")).agg(F.count("*").alias("n"), F.sum("label").alias("right"))
    totals: dict[str, list[float]] = {}
    for row in sorted(best.collect(), key=lambda r: -r["p"]):  # at most a thousand scores for each kind
        total = totals.setdefault(row["kind"], [0, 0])
        total[0] += row["n"]
        total[1] += row["right"]
        if total[1] >= PRECISION * total[0]:
            cuts[row["kind"]] = row["p"] - 0.001
    return trees, cuts


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, certain, spans`` for each row of ``docs`` (``doc_id, text``):
    arrays of the spans that strict patterns find, and of these with the
    candidates that the model selects, by kind and start.

    Selected candidates overlap no certain span. Starts and ends count code
    points. Null and empty texts have no spans; repeated rows and null ids are
    kept; further columns are ignored.
    """
    trees, cuts = _model(docs.sparkSession.sparkContext.applicationId)

    def selected(s: Column) -> Column:
        cut = F.lit(2.0)
        for kind, least in cuts.items():
            cut = F.when(s["kind"] == kind, F.lit(least)).otherwise(cut)
        return let(F.array(*features(s)), lambda f: boosting.probability(trees, [f[k] for k in range(len(FEATURES))])) > cut

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    both = let(text, lambda t: F.struct(strict(t).alias("certain"), candidates(t).alias("likely")))
    more = lambda x: F.filter(apart(x["likely"], x["certain"]), selected)
    spans = let(
        both,
        lambda x: F.struct(
            x["certain"].alias("certain"),
            F.when(F.size(x["likely"]) == 0, x["certain"]).otherwise(F.concat(x["certain"], more(x))).alias("spans"),
        ),
    )
    return docs.select("doc_id", spans.alias("_found")).select("doc_id", "_found.certain", "_found.spans")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets."""
    ordered = by_start(spans, KINDS)
    done = F.aggregate(
        ordered,
        F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.when(s["start"] < a["at"], a).otherwise(
            F.struct(
                F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
                s["end"].alias("at"),
            )
        ),
    )
    return let(done, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def _of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def summary(found: DataFrame) -> DataFrame:
    """Counts of the certain spans by kind, their checksum and all spans as text."""
    return found.select(
        "doc_id",
        *(count(F.col("certain"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"),
        listed(
            F.flatten(F.array(*(F.array_sort(_of_kind("spans", k)) for k in KINDS)))
        ).alias("spans"),
    )
