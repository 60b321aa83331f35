"""Strict JSON acceptance for landing text, as Column expressions.

``try_parse_json`` already rejects malformed text and repeated keys at any
level, but it accepts text that continues after a complete value (``{..} }``).
The depth test below closes that gap: with string literals blanked out, the
bracket depth of a single value returns to zero exactly once, at its last
character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# A JSON string literal, escapes included. Possessive quantifiers keep the
# regex engine from recursing once per character on long literals.
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'


def strip_landing_text(line: Column) -> Column:
    """Drop one leading byte-order mark, then surrounding white space."""
    no_bom = F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")
    return F.regexp_replace(no_bom, r"^\s+|\s+$", "")


def ends_after_one_value(text: Column) -> Column:
    """True when the bracket depth of ``text`` returns to zero only at its end."""
    skeleton = F.regexp_replace(text, _STRING_LITERAL, '""')
    brackets = F.regexp_replace(skeleton, r"[^\[\]{}]", "")
    steps = F.split(brackets, "")
    walk = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("closes")),
        lambda acc, ch: F.struct(
            (acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1)).alias("depth"),
            (acc["closes"] + F.when(
                acc["depth"] + F.when(ch.isin("{", "["), 1).otherwise(-1) == 0, 1).otherwise(0)
             ).alias("closes")),
    )
    last = F.substring(skeleton, -1, 1)
    return (walk["closes"] == 1) & (walk["depth"] == 0) & last.isin("}", "]")


def parse_json_object(line: Column) -> Column:
    """Variant of a line that is exactly one JSON object, else NULL.

    Accepts after :func:`strip_landing_text`; rejects blank text, the literal
    ``null``, truncated records, repeated keys and trailing text.
    """
    text = strip_landing_text(line)
    parsed = F.try_parse_json(text)
    ok = F.startswith(text, F.lit("{")) & parsed.isNotNull() & ends_after_one_value(text)
    return F.when(ok, parsed)


def parse_json_array(text: Column) -> Column:
    """Variant of text that is exactly one JSON array, else NULL."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    parsed = F.try_parse_json(stripped)
    ok = F.startswith(stripped, F.lit("[")) & parsed.isNotNull() & ends_after_one_value(stripped)
    return F.when(ok, parsed)
