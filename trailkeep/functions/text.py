"""String expressions for names and audited SQL statements."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the regex engine from recursing on long literals.
_QUOTED_LITERAL = r"'[^']*+(?:''[^']*+)*+'?"
_NUMERIC_LITERAL = r"\d(?<!\w\d)\d*"
_WHITE_SPACE = r"[ \t\r\n]+"
_EMAIL_PREDICATE = r"email = '([^']*+)'"


def equals_ignore_case(text: Column, word: str) -> Column:
    """Check whether the text equals ``word``, ignoring ASCII case; homoglyphs do not match."""
    return text.rlike(rf"(?i)\A{re.escape(word)}\z")


def matches_wildcard(text: Column, pattern: str) -> Column:
    """Match text against ``*`` and ``?`` wildcards; prefix patterns support predicate pushdown."""
    escaped = re.sub(r"([\\%_])", r"\\\1", pattern)
    return text.like(escaped.replace("*", "%").replace("?", "_"))


def statement_shape(statement: Column) -> Column:
    """Normalize a statement: mask literals with ``?``, collapse whitespace and lowercase ASCII."""
    masked = F.regexp_replace(statement, _QUOTED_LITERAL, "?")
    masked = F.regexp_replace(masked, _NUMERIC_LITERAL, "?")
    collapsed = F.trim(F.regexp_replace(masked, _WHITE_SPACE, " "))
    return F.translate(collapsed, string.ascii_uppercase, string.ascii_lowercase)


def looked_up_address(statement: Column) -> Column:
    """Extract the address from the first ``email = '...'`` predicate, or null if there is none."""
    return F.get(F.regexp_extract_all(statement, F.lit(_EMAIL_PREDICATE)), 0)
