"""Text screening for narratives: Unicode normalisation, code/SQL patterns and number tokens.

Spark has no NFKC normalisation and its regular expressions do not know which characters Python's
``str.isnumeric`` treats as numerals (CJK ideographs such as 三 or 廿), so one Arrow-batched pandas UDF
does exactly those two things for an array of texts.  Everything else (pattern matching, number
tokens, separators, comparison with the evidence) is built-in Spark expressions.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DecimalType, StringType, StructField, StructType

# Exact decimal type that number tokens and evidence values are compared in.
NUMBER_TYPE = DecimalType(38, 18)

# A table or column as SQL writes it.  In prose an article or the like often stands in its place.
_NAME = r"(?!(?:the|an?|our|your|their|its|this|that|these|those|all|each|every|time)\b)[\w\"]+(?:\.[\w\"]+)*"
_TABLE = rf"(?:table\s+)?{_NAME}"
# What a select list holds: a star, a name, a literal or a function call, maybe renamed.
_TERM = rf"(?:\*|'[^']*'|[\w.\"]+(?:\([^()]*\))?)(?:\s+as\s+\w+)?"
_CLAUSE = r"(?:where|group|order|having|limit|join|left|right|inner|cross|union|using|as)\b"
# A statement ends with the text, a quote or a semicolon; prose goes on or ends with a full stop.
_END = r"\s*(?:\z|[;`'\")]|\n)"
_OBJECT = r"(?:table|view|schema|database|index|function)"
# Whole statements, by what must follow what; a verb by itself is prose.
SQL_SHAPES = (
    rf"select\s+(?:distinct\s+)?{_TERM}(?:\s*,\s*{_TERM})*\s+from\s+{_NAME}(?:{_END}|,|\s+(?:\w{{1,2}}\s+)?{_CLAUSE})",
    rf"select\s+(?:\*|[0-9.]+|'[^']*'|\w+\([^()]*\)){_END}",
    rf"insert\s+(?:into|overwrite)\s+{_TABLE}\s*(?:\(|values\b|select\b)",
    rf"merge\s+into\s+{_NAME}\s+(?:as\s+)?(?:\w+\s+)?using\b",
    rf"update\s+{_NAME}\s+set\s+{_NAME}\s*=",
    rf"delete\s+from\s+{_NAME}(?:{_END}|\s+{_CLAUSE})",
    rf"(?:create|alter|drop|truncate)\s+(?:or\s+replace\s+)?(?:(?:temporary|external|global)\s+)*{_OBJECT}\s+"
    rf"(?:if\s+(?:not\s+)?exists\s+)?{_NAME}(?:{_END}|\s*\(|\s+(?:as|add|rename|set|using|like|cascade)\b)",
    rf"(?:grant|revoke)\s+(?:select|insert|update|delete|all|usage)\b[\w\s,]*\s+on\s+{_TABLE}\s+(?:to|from)\s",
    rf"show\s+(?:{_OBJECT}s|databases|columns|partitions|create\s+table\s+{_NAME})(?:{_END}|\s+(?:in|from|like)\s+{_NAME}{_END})",
    rf"(?:describe|desc)\s+(?:(?:{_OBJECT}|extended|formatted)\s+{_NAME}|\w+[_.]\w+){_END}",
    r"call\s+[\w.]+\(", r"values\s*\(\s*(?:[-0-9']|null\b)", rf"with\s+{_NAME}\s+as\s*\(",
    rf"set\s+{_NAME}\s*=", rf"use\s+(?:{_OBJECT}\s+)?{_NAME}\s*;",
)
# A query that is cut short still shows by its verb in capitals.
SQL_QUERY_START = r"\bSELECT\s+[\w*'\"(]"
CODE_FENCE = r"([`~])\1\1"
IMPORT_LINE = r"(?m)^\s*(?:from [\w.]+ import \S.*|import [\w.]+(?: as \w+)?(?:, ?[\w.]+)*;?)\s*$"

# A number as a narrative may write it, alone between blanks: thousands commas, a fraction, a power of ten, a percent sign.
PLAIN_NUMBER = r"[-+]?(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]*)(?:\.[0-9]+)?(?:[eE]\+?[0-9]{1,2})?%?"
# More decimals than the comparison keeps.
LONG_FRACTION = r"\.[0-9]{18}[0-9]*[1-9]"
# Words that state a quantity: counting words, alone, in the plural or with -fold, and words for parts and multiples.
COUNTING_WORDS = (
    "zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen",
    "fourteen", "fifteen", "sixteen", "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty", "fifty", "sixty",
    "seventy", "eighty", "ninety", "hundred", "thousand", "million", "billion", "trillion")
QUANTITY_WORDS = ("nil", "nan", "infinity", "infinite", "half", "halves", "halved", "quarter", "quarters", "twice", "thrice",
                  "double", "doubled", "triple", "tripled", "dozen", "dozens")
NUMBER_WORDS = rf"(?:{'|'.join(COUNTING_WORDS)})(?:s|fold)?|{'|'.join(QUANTITY_WORDS)}"
# Mathematical signs beyond ASCII, and Chinese quantities that Unicode does not class as numerals.
NUMBER_SIGNS = r"[\p{Sm}&&[^\x00-\x7F]]|[两双半几]"

# The UDF below is shipped to Python workers by value, so workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROFILE_TYPE = StructType([StructField("normalized", ArrayType(StringType())),
                           StructField("foreign_numeral", BooleanType())])


def _is_foreign_numeral(ch: str) -> bool:
    return ch.isnumeric() and not ("0" <= ch <= "9")


@F.pandas_udf(PROFILE_TYPE)
def text_profile(texts: pd.Series) -> pd.DataFrame:
    """NFKC form of each text of an array, and whether any text holds a numeral other than 0-9 before
    or after normalisation (Python's notion of numeric characters)."""
    normalized, foreign = [], []
    for arr in texts:
        if arr is None:
            normalized.append(None)
            foreign.append(False)
            continue
        items = list(arr)
        out = [None if t is None else unicodedata.normalize("NFKC", t) for t in items]
        normalized.append(out)
        foreign.append(any(_is_foreign_numeral(c) for t in items + out if t for c in t))
    return pd.DataFrame({"normalized": normalized, "foreign_numeral": foreign})


def _any_text(texts: Column, predicate) -> Column:
    return F.coalesce(F.exists(texts, lambda t: F.coalesce(predicate(t), F.lit(False))), F.lit(False))


def has_code(texts: Column) -> Column:
    """True when any (normalised) text holds an SQL statement, an import line or a code fence."""
    statement = rf"(?i)\b(?:{'|'.join(SQL_SHAPES)})"
    return _any_text(texts, lambda t: t.rlike(CODE_FENCE) | t.rlike(IMPORT_LINE) | t.rlike(SQL_QUERY_START) | t.rlike(statement))


def has_control(texts: Column) -> Column:
    return _any_text(texts, lambda t: t.rlike(r"[\p{Cc}\p{Cf}]"))


def has_mark(texts: Column) -> Column:
    return _any_text(texts, lambda t: t.rlike(r"\p{M}"))


def has_numeric_form(texts: Column) -> Column:
    """Words or signs that state a number without digits (normalised texts)."""
    return _any_text(texts, lambda t: t.rlike(rf"(?i)\b(?:{NUMBER_WORDS})\b") | t.rlike(NUMBER_SIGNS))


def _figures(t: Column) -> Column:
    """The blank-separated parts of a text that hold a digit, without punctuation around them.  Chinese characters
    stand next to numbers without blanks, so they separate as well."""
    parts = F.split(F.regexp_replace(t, r"\p{IsHan}", " "), r"\s+")
    return F.transform(F.filter(parts, lambda part: part.rlike("[0-9]")),
                       lambda part: F.regexp_replace(part, r"^[^\p{L}0-9.+-]+|[^\p{L}0-9%]+$", ""))


def has_split_number(texts: Column) -> Column:
    """Digits that only blanks and punctuation part, as in '59 272'."""
    return _any_text(texts, lambda t: t.rlike(r"[0-9][^\p{L}0-9]*\s[^\p{L}0-9]*[0-9]"))


def has_stray_digit(texts: Column) -> Column:
    """Digits that are not part of a plain number, as in '1.2.3', '10:01' or 'v2'."""
    return _any_text(texts, lambda t: F.exists(_figures(t), lambda part: ~part.rlike(f"^{PLAIN_NUMBER}$")))


def number_tokens(texts: Column) -> Column:
    """All plain numbers of all texts, as exact decimals; one that the decimal type cannot hold exactly becomes null,
    which matches nothing."""
    figures = F.flatten(F.transform(F.filter(texts, lambda t: t.isNotNull()), _figures))
    return F.transform(figures, lambda part: F.when(~part.rlike(LONG_FRACTION), F.regexp_replace(part, "[,%]", "")
                                                    .try_cast(NUMBER_TYPE)))


def text_numbers(text: Column) -> Column:
    """Every run of digits of one text as a decimal."""
    return F.transform(F.regexp_extract_all(text, F.lit("[0-9]+"), F.lit(0)), lambda run: run.try_cast(NUMBER_TYPE))


def states_no_number(text: Column) -> Column:
    """True for a name of ASCII letters that can stand in a narrative without looking like a number or code."""
    return text.rlike("^[A-Za-z][A-Za-z _-]*$") & ~has_numeric_form(F.array(text)) & ~has_code(F.array(text))


def tenths_text(tenths: Column) -> Column:
    """A non-negative count of tenths as text with one decimal ('13' -> '1.3')."""
    t = tenths.cast("long")
    return F.concat(F.floor(t / 10).cast("long").cast("string"), F.lit("."), F.pmod(t, F.lit(10)).cast("string"))
