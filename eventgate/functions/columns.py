"""Column expressions with the exact semantics the event model needs.

Spark's defaults differ from the event model's rules in a few places: ``trim`` misses tab and U+3000,
``length`` counts code points rather than UTF-16 units, and the timestamp cast is both too lenient
(no offset, ``+0800``) and too strict (lower-case ``t``/``z``, no seconds).  Each helper here closes one
of those gaps while staying a plain column expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's white-space set (Character.isWhitespace): space, tab, line breaks, U+1680, U+2000-U+2006,
# U+2008-U+200A, U+2028, U+2029, U+205F, U+3000 and U+001C-U+001F; no-break spaces are excluded.
_BLANK = r"^\p{javaWhitespace}*\z"

# Strict ISO-8601 date-time with an offset: date, T, hh:mm, optional :ss with optional 1-9 digit
# fraction, then Z or +hh:mm[:ss] / -hh:mm[:ss].  T and Z may be lower case.
_STRICT_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
                 r"([Zz]|[+-][0-9]{2}:[0-9]{2}(:[0-9]{2})?)\z")

# Lenient ISO-8601 (applied after upper-casing): a date, optionally T and a time of hh, hh:mm or
# hh:mm:ss[.f], optionally an offset (Z, +hh, +hhmm or +hh:mm) after the time.  No offset means UTC.
_LENIENT_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?"
                  r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z")


def is_blank(col: Column) -> Column:
    """True for null, empty or white-space-only text (Java white-space set)."""
    # Most texts start with a printable ASCII character, which decides without the pattern.
    return col.isNull() | (~((col >= "!") & (col < "\x7f")) & col.rlike(_BLANK))


def int_div(num: Column, den: Column | int) -> Column:
    """Integer division rounded toward minus infinity (den > 0), exact for long operands."""
    d = den if isinstance(den, Column) else F.lit(den)
    # num - pmod(num, d) is an exact multiple of d, so integral division is exact.
    return F.call_function("div", num - F.pmod(num, d), d)


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units, as Java's String.length: characters outside the BMP count 2."""
    cp = F.length(col)
    # Up to 128 code points the UTF-16 length is at most 256, so the cheap count decides.
    units = F.shiftright(F.octet_length(F.encode(col, "UTF-16BE")), 1)
    return F.when(cp <= 128, cp).otherwise(units)


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, rounded down."""
    return int_div(F.unix_micros(ts), 1000)


def strict_instant(text: Column) -> Column:
    """The instant of an ISO-8601 date-time with an offset, else null.

    The shape is checked first, so forms that Spark's cast would accept but the event model refuses
    (no offset, a space separator, ``+0800``, epoch numbers, surrounding blanks) give null.  Lower-case
    ``t``/``z`` are upper-cased and a missing ``:ss`` is supplied before the cast, which also rejects
    dates and clock values that do not exist.
    """
    upper = F.translate(text, "tz", "TZ")
    with_seconds = F.when(F.substring(upper, 17, 1) == ":", upper).otherwise(
        F.concat(F.substring(upper, 1, 16), F.lit(":00"), F.substring(upper, 17, 64)))
    return F.when(text.rlike(_STRICT_SHAPE), with_seconds.try_cast("timestamp"))


def lenient_instant(text: Column) -> Column:
    """The instant of an ISO-8601 date or date-time with T, offset optional (UTC when absent), else null."""
    upper = F.upper(text)
    return F.when(upper.rlike(_LENIENT_SHAPE), upper.try_cast("timestamp"))


def half_up_tenths(num: Column, den: Column) -> Column:
    """num / den to one decimal, halves rounded up: floor((20*num + den) / (2*den)) / 10; null unless den > 0.

    Integer arithmetic only, so 5/4 gives 1.3 and 7/20 gives 0.4 on every engine.
    """
    n = num.cast("long")
    d = den.cast("long")
    return F.when(d > 0, int_div(F.lit(20) * n + d, F.lit(2) * d).cast("double") / 10.0)


def share_tenths(part: Column, total: Column) -> Column:
    """100 * part / total to one decimal, halves up: floor((2000*part + total) / (2*total)) / 10."""
    p = part.cast("long")
    t = total.cast("long")
    return F.when(t > 0, int_div(F.lit(2000) * p + t, F.lit(2) * t).cast("double") / 10.0)


def json_texts(text: Column, fields) -> Column:
    """The fields of a JSON object as a struct of texts, for :func:`is_compact_object`."""
    return F.from_json(text, ", ".join(f"{field} string" for field in fields), {"allowSingleQuotes": "false"})


def is_compact_object(text: Column, texts: Column, fields) -> Column:
    """True when the text is just the fields in order, all of them texts, without blanks or escapes.

    An escape is longer than what it stands for, so a text that holds one differs from its fields put together again, as
    does one with numbers, repeated keys or anything behind the object.
    """
    parts = [part for field in fields for part in (F.lit(f'","{field}":"'), texts[field])]
    parts[0] = F.lit(f'{{"{fields[0]}":"')
    return F.coalesce(text == F.concat(*parts, F.lit('"}')), F.lit(False))


def parsed_pair(text: Column) -> Column:
    """The text as the first of two array elements, for :func:`only_object`."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))


def only_object(text: Column, pair: Column) -> Column:
    """The parsed text as a variant if it is exactly one JSON object, else null.

    The parser stops at the end of the first value.  As the first of two array elements, a value with anything behind it
    no longer fits.
    """
    alone = (F.try_variant_get(pair, "$[1]", "string") == "end") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(text.rlike(r"^[ \t\r\n]*\{") & alone, F.try_variant_get(pair, "$[0]", "variant"))


def number_as_written(payload: Column, parsed: Column, name: str, text: Column) -> Column:
    """``text``, the field of a parsed object as text; a number as the payload writes it (``1.50``, ``1e5``)."""
    written = F.regexp_extract_all(payload, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == text.try_cast("double"))
    kind = F.schema_of_variant(F.try_variant_get(parsed, f"$.{name}", "variant"))
    return F.when(text.rlike(r"^-?[0-9.]+(E-?[0-9]+)?$") & (kind != "STRING"),
                  F.coalesce(F.try_element_at(same, F.lit(-1)), text)).otherwise(text)
