"""Licence scan: an Aho-Corasick automaton finds identifier tags and phrases
of licence notices in one pass, and a shunting-yard parser reads the licence
expression behind each tag.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import binary

# Phrases that name a licence for certain, and the label of each.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Further wordings, with how sure they are.
HINTS = {
    "gnu general public license version 3": ("gpl-3", 0.9),
    "gnu general public license version 2": ("gpl-2", 0.9),
    "gnu lesser general public license": ("lgpl", 0.9),
    "gnu affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.8),
    "permission is hereby granted free of charge": ("mit", 0.8),
    "creative commons attribution": ("cc-by", 0.7),
}
# Identifiers of licences in common use, as they stand behind a tag.
IDENTIFIERS = frozenset(
    """0bsd afl-3.0 agpl-3.0 agpl-3.0-only agpl-3.0-or-later apache-1.1 apache-2.0 artistic-2.0 blueoak-1.0.0
    bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear bsd-4-clause bsl-1.0 busl-1.1
    cc-by-3.0 cc-by-4.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nd-4.0 cc-by-sa-3.0 cc-by-sa-4.0 cc0-1.0
    cddl-1.0 cddl-1.1 cecill-2.1 ecl-2.0 elastic-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 gfdl-1.3
    gpl-1.0 gpl-2.0 gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0-only gpl-3.0-or-later isc
    lgpl-2.0 lgpl-2.1 lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-only lgpl-3.0-or-later lppl-1.3c
    mit mit-0 mpl-1.1 mpl-2.0 ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 php-3.01 postgresql
    psf-2.0 python-2.0 ruby sspl-1.0 unicode-3.0 unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1""".split()
)
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)", re.IGNORECASE)
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# ASCII letters are lower-cased; all other ASCII characters but digits part words.
TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)


def parse_expression(expression: str, operand: Callable, apply: Callable):
    """The value of a licence expression, or None if it is broken: ``operand``
    gives the value of an identifier and ``apply`` that of an operator with its
    two sides. ``with`` binds closest, then ``and``, then ``or``."""
    out: list = []
    waiting: list[str] = []

    def reduce() -> None:
        right, left = out.pop(), out.pop()
        out.append(apply(waiting.pop(), left, right))

    operand_next = True
    try:
        for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
            if token in PRECEDENCE:
                if operand_next:
                    return None
                while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]:
                    reduce()
                waiting.append(token)
                operand_next = True
            elif token == "(":
                if not operand_next:
                    return None
                waiting.append(token)
            elif token == ")":
                while waiting[-1] != "(":
                    reduce()
                waiting.pop()
            elif operand_next:
                out.append(operand(token))
                operand_next = False
            else:
                break  # the text goes on behind the expression
        while waiting:
            if waiting[-1] == "(":
                return None
            reduce()
    except IndexError:
        return None
    return out[0] if len(out) == 1 else None


def _with(names: frozenset[str], exception: frozenset[str]) -> frozenset[str]:
    return frozenset(f"{x} with {'+'.join(sorted(exception))}" for x in names)


def label(identifier: str) -> str:
    """One name for all ways to write a licence: no ``-only``, no ``.0``."""
    return re.sub(r"(?<=\d)\.0$", "", re.sub(r"(-only|-or-later|\+)$", "", identifier))


def known_part(text: str) -> str:
    """The expression at the start of a tag's text, in the labels of its licences.
    It ends before the first word that is neither an operator nor an identifier;
    those of exceptions and of a project's own licences aren't listed anywhere."""
    out: list[str] = []
    for token in re.findall(r"[()]|[^\s()]+", text.lower()):
        if token in PRECEDENCE or token in "()" or (out and out[-1] == "with" and "-" in token):
            out.append(token)
        elif token.removesuffix("+") in IDENTIFIERS or token.startswith("licenseref-"):
            out.append(label(token))
        else:
            break
    while out and (out[-1] in PRECEDENCE or out[-1] == "("):
        out.pop()
    return " ".join(out)


def expression_names(expression: str) -> frozenset[str]:
    """All licences that an expression names; none if it is broken."""

    # Beside all names, the first way to satisfy each part: it names an exception.
    def apply(operator: str, left: tuple, right: tuple) -> tuple:
        if operator == "with":
            return _with(left[0], right[1]), _with(left[1], right[1])
        return left[0] | right[0], left[1] if operator == "or" else left[1] | right[1]

    found = parse_expression(expression, lambda x: (frozenset([x]),) * 2, apply)
    return found[0] if found else frozenset()


def expression_choices(expression: str) -> list[frozenset[str]]:
    """The ways to satisfy a licence expression: one set of identifiers for
    each. Their number can double with every ``and``. A broken expression has
    no ways."""

    def apply(operator: str, left: list, right: list) -> list:
        if operator == "or":
            return list(dict.fromkeys(left + right))
        if operator == "with":
            return [_with(way, right[0]) for way in left]
        return list(dict.fromkeys(a | b for a in left for b in right))

    return parse_expression(expression, lambda x: [frozenset([x])], apply) or []


def build_automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *HINTS, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: bytes, automaton) -> tuple:
    """Columns of ``scan`` behind the id."""
    words = text.translate(TO_WORDS).split()
    line = f" {b' '.join(words).decode()} "
    places, base, labels, score = [], set(), set(), 0.0
    for end, phrase in automaton.iter(line):
        if phrase in NOTICES:
            places.append(line.count(" ", 0, end - len(phrase) - 1))
            base.add(NOTICES[phrase])
            score = 1.0
        elif phrase in HINTS:
            label, sure = HINTS[phrase]
            labels.add(label)
            score = max(score, sure)
        else:
            score = max(score, 0.5)
    if score and TAG in line:
        for expression in EXPRESSION.findall(text.decode()):
            names = expression_names(known_part(expression))
            labels |= names
            score = 1.0 if names else score
    # A wording may leave open which version it means; a label that tells goes first.
    labels = {x for x in labels if not any(y.startswith(f"{x}-") for y in labels | base)}
    joined = lambda x: ",".join(sorted(x))
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, joined(base), joined(base | labels), score


def scan(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id, text``): ``n_words``, the
    number of licence phrases (``n_base``), the first word of the first and of
    the last one, their ``base_labels``, all ``labels`` (further wordings and
    identifier tags added) and a ``score`` from 0 (no sign of a licence) to 1.

    Words are runs of ASCII letters, digits and non-ASCII characters. A null
    or empty text has no words and score 0. Repeated rows and null ids are
    kept; further columns are ignored.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for part in parts:
            found = [scan_text(t, automaton) for t in binary(part.column(1))]
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["doc_id", *names])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long, "
        "last_word long, base_labels string, labels string, score double"
    )
    return rows.mapInArrow(batches, schema)
