"""Parsing rules for raw text: amounts, list prices, timestamps and statuses.

All rules are strict and deterministic: a value either matches the documented
shape exactly or becomes NULL. They use only built-in expressions, so they run
inside whole-stage code generation and never raise under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact spellings of the raw status and the normalised status they stand for.
# Matching is exact: no trimming, no case folding.
STATUS_MAP: dict[str, str] = {
    "paid": "paid",
    "Paid": "paid",
    "PAID": "paid",
    "refunded": "refunded",
    "Refunded": "refunded",
    "cancelled": "cancelled",
}
DEFAULT_STATUS = "unknown"

# A decimal number with optional sign and exponent (after trimming end spaces).
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss[.f] (1-6 digits).
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?$"

# Characters deleted from an amount before it is read as a number.
AMOUNT_STRIP_CHARACTERS = "$,€"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_spaces(c: Column) -> Column:
    # F.trim removes only the space character, which is what "end spaces" means.
    return F.trim(c)


def _without(c: Column, characters: str) -> Column:
    """``c`` without any of ``characters``. Plain replacement: most texts hold none
    of them and pass through uncopied."""
    for character in characters:
        c = F.replace(c, F.lit(character), F.lit(""))
    return c


def is_decimal_text(col: Column | str) -> Column:
    """True when ``col`` (end spaces ignored) is a plain decimal number."""
    return _trim_spaces(_col(col).cast("string")).rlike(DECIMAL_PATTERN)


def parse_number(col: Column | str) -> Column:
    """Text to double when it is a decimal number (end spaces ignored), else NULL.

    ``try_cast`` alone would also accept ``1d``, ``0x1p3``, ``NaN`` or ``inf``;
    the pattern admits only plain decimals.
    """
    t = _trim_spaces(_col(col).cast("string"))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_amount(col: Column | str) -> Column:
    """Amount text to double: delete every ``$``, comma and euro sign, then
    read a decimal number. A decimal comma is therefore lost (``12,50`` -> 1250),
    which is the established rule of the mart."""
    return parse_number(_without(_col(col).cast("string"), AMOUNT_STRIP_CHARACTERS))


def parse_amount_decimal_comma(col: Column | str) -> Column:
    """Alternative amount rule: delete ``$`` and the euro sign, turn each comma
    into a dot, then read a decimal number (``12,50`` -> 12.5)."""
    return parse_number(F.replace(_without(_col(col).cast("string"), "$€"), F.lit(","), F.lit(".")))


# Extra layouts a caller may accept besides the ISO shape, each rewritten to
# the ISO shape by an anchored pattern before the strict parse.
EXTRA_TIMESTAMP_LAYOUTS: dict[str, tuple[str, str]] = {
    "dd/MM/yyyy": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1"),
    "dd/MM/yyyy HH:mm": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$", "$3-$2-$1 $4:$5:00"),
    "dd/MM/yyyy HH:mm:ss": (
        r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$",
        "$3-$2-$1 $4:$5:$6",
    ),
}


def _parse_iso(t: Column) -> Column:
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_timestamp(col: Column | str, formats: tuple[str, ...] = ()) -> Column:
    """Timestamp text to ``timestamp_ntz``, or NULL.

    Accepted: ``yyyy-MM-dd`` optionally followed by a space or ``T`` and
    ``HH:mm:ss[.f]`` with one to six fraction digits, end spaces ignored, and it
    must be a valid calendar time (no hour 24, no 30 February).

    ``formats`` adds layouts from ``EXTRA_TIMESTAMP_LAYOUTS``, tried in the
    given order after the ISO shape; a value's result never depends on other
    rows. Parsing never goes through the session time zone.
    """
    t = _trim_spaces(_col(col).cast("string"))
    parsed = [_parse_iso(t)]
    for fmt in formats:
        if fmt not in EXTRA_TIMESTAMP_LAYOUTS:
            raise ValueError(f"unsupported timestamp layout {fmt!r}; known: {sorted(EXTRA_TIMESTAMP_LAYOUTS)}")
        pattern, iso = EXTRA_TIMESTAMP_LAYOUTS[fmt]
        parsed.append(F.when(t.rlike(pattern), _parse_iso(F.regexp_replace(t, pattern, iso))))
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def normalize_status(
    col: Column | str,
    mapping: Mapping[str, str] = STATUS_MAP,
    default: str = DEFAULT_STATUS,
) -> Column:
    """Map exact raw spellings to a normalised status; anything else, NULL
    included, becomes ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    lookup = F.create_map(*pairs)
    c = _col(col)
    return F.coalesce(F.when(c.isNotNull(), F.try_element_at(lookup, c)), F.lit(default))
