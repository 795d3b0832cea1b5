"""Tokenize SQL text and normalize statements for comparison.

Every pattern is possessive and resumes where the previous match ended, so text of any length is
scanned in one linear pass without recursion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import let


def _quoted_pattern(quote: str) -> str:
    return rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}"


WORD = r"(?!\d)\w++"
NUMBER = r"\d++(?:\.\d++)?"
OPERATOR = r"[<>!]=|<>|\|\|"
BACKTICKED = _quoted_pattern("`")
QUOTED = "|".join([_quoted_pattern("'"), _quoted_pattern('"'), BACKTICKED])
COMMENT = r"--[^\n]*+|/\*.*?\*/"
TOKEN_SEPARATOR = rf"\s*+(?:(?:{COMMENT})\s*+)*+"

_ONE_TOKEN = rf"({WORD}|[(),.]|{NUMBER}|{QUOTED}|{OPERATOR}|.)"
_NEXT_TOKEN = rf"(?s)\G{TOKEN_SEPARATOR}{_ONE_TOKEN}"
_NEXT_UNQUALIFIED_TOKEN = rf"(?s)\G{TOKEN_SEPARATOR}(?:{WORD}{TOKEN_SEPARATOR}\.{TOKEN_SEPARATOR})*+{_ONE_TOKEN}"
_NEXT_BRACKET = rf"""(?s)\G(?:[^()'"`/-]++|{QUOTED}|{COMMENT}|-|/(?!\*))*+([()]|\z)"""


def sql_tokens(text: Column) -> Column:
    """Split SQL into words, numbers, quoted text and operators, skipping whitespace and comments."""
    return F.regexp_extract_all(text, F.lit(_NEXT_TOKEN), 1)


def _first_char_between(token: Column, min_char: str, max_char: str) -> Column:
    return (token >= min_char) & (token < chr(ord(max_char) + 1))


def is_word(token: Column) -> Column:
    """Return true if the token starts with an ASCII letter or an underscore."""
    return (
        _first_char_between(token, "a", "z")
        | _first_char_between(token, "A", "Z")
        | token.startswith("_")
    )


def is_number(token: Column) -> Column:
    """Return true if the token starts with an ASCII digit."""
    return _first_char_between(token, "0", "9")


def is_string(token: Column) -> Column:
    """Return true if the token is single- or double-quoted."""
    return token.startswith("'") | token.startswith('"')


def is_well_formed(text: Column) -> Column:
    """Return true if all quotes and comments are closed and the parentheses are balanced.

    The replacement leaves only parentheses, unless an unterminated quote or comment stops it early.
    Any other character, or an unmatched closing parenthesis, makes the depth permanently null.
    """

    def update_depth(depth: Column, character: Column) -> Column:
        return (
            F.when(character == "(", depth + 1)
            .when((character == ")") & (depth > 0), depth - 1)
            .when(character == "", depth)
        )

    parens = F.split(F.regexp_replace(text, _NEXT_BRACKET, "$1"), "")
    return F.aggregate(parens, F.lit(0), update_depth).eqNullSafe(0)


def fold_case(token: Column) -> Column:
    """Lowercase a word token, leaving any other token unchanged."""
    return F.when(is_word(token), F.lower(token)).otherwise(token)


def canonical_sql(text: Column) -> Column:
    """Normalize well-formed SQL by lowercasing words and joining tokens with single spaces."""
    return F.array_join(F.transform(sql_tokens(text), fold_case), " ")


def query_shape(text: Column) -> Column:
    """Like :func:`canonical_sql`, with ``?`` in place of every numeric and string literal."""

    def mask_literal(token: Column) -> Column:
        return (
            F.when(is_word(token), F.lower(token))
            .when(is_string(token) | is_number(token), "?")
            .otherwise(token)
        )

    return F.array_join(F.transform(sql_tokens(text), mask_literal), " ")


def unqualified_sql(text: Column) -> Column:
    """Like :func:`canonical_sql`, without qualifiers: ``SUM(t.cost)`` gives ``sum ( cost )``."""
    tokens = F.regexp_extract_all(text, F.lit(_NEXT_UNQUALIFIED_TOKEN), 1)
    return F.array_join(F.transform(tokens, fold_case), " ")


def expression_logic(expression: Column) -> Column:
    """Normalize an untrusted expression for comparison; null if it is malformed or empty."""
    normalized = F.when(is_well_formed(expression), unqualified_sql(expression))
    return let(normalized, lambda text: F.when(text != "", text))


def string_literals(text: Column) -> Column:
    """Return the distinct string literals verbatim, without their enclosing quotes."""
    strings = F.filter(sql_tokens(text), is_string)
    return F.array_distinct(
        F.transform(strings, lambda s: F.substring(s, 2, F.length(s) - 2))
    )


def spaced_tokens(text: Column) -> Column:
    """Join tokens with spaces, percent-escaping any spaces inside quotes.

    Every remaining space is a token boundary, so a pattern anchored on spaces can never match
    inside quoted text. :func:`unescape_spaces` reverses the escaping.
    """

    def escape(token: Column) -> Column:
        return F.replace(
            F.replace(token, F.lit("%"), F.lit("%25")), F.lit(" "), F.lit("%20")
        )

    return F.array_join(F.transform(sql_tokens(text), escape), " ")


def unescape_spaces(tokens: Column) -> Column:
    """Undo the escaping of :func:`spaced_tokens`."""
    return F.replace(
        F.replace(tokens, F.lit("%20"), F.lit(" ")), F.lit("%25"), F.lit("%")
    )
