"""Extract metrics, function calls and time grains from well-formed SQL statements.

These functions operate on an *outline*: the statement with comments removed, quoted text
hex-encoded, and each parenthesis annotated with its nesting depth::

    SUM(IF(r = 'a', x, 0)) AS y   ->   SUM("1"IF("2"r = '276127', x, 0)"2")"1" AS y

Quoted text and comments therefore cannot be mistaken for keywords, and a regex can match
parentheses by depth, however deeply the statement is nested.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import let
from metriclode.functions.sql_text import (
    COMMENT,
    NUMBER,
    OPERATOR,
    QUOTED,
    WORD,
    fold_case,
    is_well_formed,
    is_word,
)

AGGREGATES = ("sum", "count", "countif", "avg", "min", "max", "approx_count_distinct")
DATE_UNITS = ("day", "week", "month", "quarter", "year")

# Keywords that can precede a parenthesis without being a function call.
_NON_FUNCTION_KEYWORDS = (
    "all and as between by case distinct else exists from having in join not on or over select "
    "then using when where"
).split()


def _keyword_pattern(*alternatives: str) -> str:
    return rf"(?<!\w)(?:{'|'.join(alternatives)})(?!\w)"


_TEXT_SEGMENT = rf"""(?s)(?:[^'"`/-]++|-(?!-)|/(?!\*))++|{QUOTED}|{COMMENT}|.+"""
ENCODED_BACKTICK = "'60"
BRACKETED = r'\((?<depth>"\d++")(?:[^)]++|\)(?!\k<depth>))*+\)\k<depth>'

# Keywords that terminate a SELECT list, unless they are inside parentheses within the list.
_SELECT_LIST_END = _keyword_pattern(
    "from|select|union|intersect|where|having|qualify",
    r"(?:group|order)\s++by|limit\s++\d++",
    r'except(?:\s++(?:distinct|all|select)|\s*+\("\d++"\s*+select)',
)
# A keyword after a dot is a column name, unless the dot is a decimal point.
_NON_TERMINATOR = r"distinct\s++from|\d++\.?+|\.\s*+\w*+"
_SELECT_LIST = (
    rf"(?i)select(?<![\w.]select)(?!\w)\s*+(?:{_keyword_pattern('distinct')})?+"
    rf"(?=((?:[^\w();.]++|{BRACKETED}|{_NON_TERMINATOR}|(?!{_SELECT_LIST_END})\w++)*+))"
)
_SELECT_ITEM = rf"(?:[^,(]++|{BRACKETED})++"
_AGGREGATE_CALL = rf"(?i){_keyword_pattern(*AGGREGATES)}\s*+\("
_NEXT_UNQUALIFIED_TOKEN = rf"""(?s)\G\s*+(?:{WORD}\s*+\.\s*+)*+({WORD}|{NUMBER}|'\w++'|{OPERATOR}|.)(?:"\d++")?"""
_NESTED_COLUMN = rf"\w\s*+\.\s*+{WORD}\s*+\."
_CALL = rf"(?<!\w)({WORD})\s*+\("
_DATE_UNIT = (
    rf'(?i)(?<!\w)(?=(?:extract\s*+\("\d++"|(?:date|datetime|timestamp)_trunc\s*+\('
    rf"(?:[^,()]++|{BRACKETED})*+,)\s*+({_keyword_pattern(*DATE_UNITS)}))"
)


def sql_outline(text: Column) -> Column:
    """Convert well-formed SQL text to its outline."""

    def mask_segment(segment: Column) -> Column:
        is_quoted = F.substring(segment, 1, 1).isin("'", '"', "`")
        return (
            F.when(is_quoted, F.concat(F.lit("'"), F.hex(segment), F.lit("'")))
            .when(F.substring(segment, 1, 2).isin("--", "/*"), " ")
            .otherwise(segment)
        )

    segments = F.regexp_extract_all(text, F.lit(_TEXT_SEGMENT), 0)
    return annotate_bracket_depths(
        F.array_join(F.transform(segments, mask_segment), "")
    )


def annotate_bracket_depths(code: Column, lead: str = "") -> Column:
    """Append the nesting depth, in double quotes, to every parenthesis prefixed by ``lead``.

    The code is split on those parentheses. A segment preceded by ``paren_count`` of them, of which
    ``opened`` are opening ones, has depth ``opened - (paren_count - opened)``.
    """

    def split_on_closing(part: Column, opened: Column) -> Column:
        def build_segment(code: Column, closed: Column) -> Column:
            return F.struct(
                code.alias("code"), opened.alias("opened"), closed.alias("closed")
            )

        return F.transform(F.split(part, rf"{lead}\)"), build_segment)

    def restore_paren(segment: Column, paren_count: Column) -> Column:
        def annotate(paren: str, depth: Column) -> Column:
            prefix = F.lit(f'{lead}{paren}"')
            return F.concat(prefix, depth.cast("string"), F.lit('"'), segment["code"])

        depth = 2 * segment["opened"] - paren_count
        return (
            F.when(paren_count == 0, segment["code"])
            .when(segment["closed"] == 0, annotate("(", depth))
            .otherwise(annotate(")", depth + 1))
        )

    segments = F.flatten(F.transform(F.split(code, rf"{lead}\("), split_on_closing))
    return F.array_join(F.transform(segments, restore_paren), "")


def first_select_items(outline: Column) -> Column:
    """Return the items of the first SELECT list, each as an outline."""
    return F.regexp_extract_all(
        F.regexp_extract(outline, _SELECT_LIST, 1), F.lit(_SELECT_ITEM), 0
    )


def _aggregate_items(outline: Column) -> Column:
    """Return ``(metric_id, metric_sql_core, nested_column)`` for each aggregate SELECT item.

    The ID is null if the item has no alias, and the whole struct is null if it contains a subquery.
    """

    def decode_quoted(token: Column, default: Column) -> Column:
        quoted = F.unhex(F.btrim(token, F.lit("'"))).cast("string")
        return F.when(token.startswith("'"), quoted).otherwise(default)

    def parse_item(item: Column) -> Column:
        def parse_tokens(tokens: Column) -> Column:
            last_token = F.element_at(tokens, -1)
            is_identifier = is_word(last_token) | last_token.startswith(
                ENCODED_BACKTICK
            )
            has_alias = (F.lower(F.element_at(tokens, -2)) == "as") & is_identifier
            expression = F.slice(
                tokens, 1, F.size(tokens) - F.when(has_alias, 2).otherwise(0)
            )

            def build_metric(core_tokens: Column) -> Column:
                fields = (
                    F.when(
                        has_alias,
                        F.replace(decode_quoted(last_token, last_token), F.lit("`")),
                    ).alias("metric_id"),
                    F.array_join(core_tokens, " ").alias("metric_sql_core"),
                    item.rlike(_NESTED_COLUMN).alias("nested_column"),
                )
                return F.when(
                    ~F.array_contains(core_tokens, "select"), F.struct(*fields)
                )

            return let(
                F.transform(expression, lambda t: decode_quoted(t, fold_case(t))),
                build_metric,
            )

        return let(
            F.regexp_extract_all(item, F.lit(_NEXT_UNQUALIFIED_TOKEN), 1), parse_tokens
        )

    select_lists = F.array_join(
        F.regexp_extract_all(outline, F.lit(_SELECT_LIST), 1), ","
    )
    items = F.regexp_extract_all(select_lists, F.lit(_SELECT_ITEM), 0)
    aggregates = F.filter(
        items, lambda item: item.contains("(") & item.rlike(_AGGREGATE_CALL)
    )
    return F.transform(aggregates, parse_item)


def named_metrics(outline: Column) -> Column:
    """Return every aggregate SELECT item ending in ``AS alias``, including in subqueries and unions.

    Each is a struct of ``metric_id`` (the alias), ``metric_sql_core`` (the normalized expression)
    and ``nested_column``, which is true if normalization stripped a nested field path.
    """
    return F.filter(
        _aggregate_items(outline), lambda item: item["metric_id"].isNotNull()
    )


def first_aggregate(outline: Column) -> Column:
    """Return the normalized expression of the first aggregate SELECT item, aliased or not."""
    return F.get(F.array_compact(_aggregate_items(outline)), 0)["metric_sql_core"]


def extract_core_expression(text: Column) -> Column:
    """Return the :func:`first_aggregate` of untrusted SQL; null if it is malformed or has none."""
    return F.when(is_well_formed(text), first_aggregate(sql_outline(text)))


def _distinct_words(outline: Column, pattern: str, group: int) -> Column:
    words = F.regexp_extract_all(outline, F.lit(pattern), group)
    return F.array_distinct(F.transform(words, lambda word: F.lower(word)))


def called_functions(outline: Column) -> Column:
    """Return the distinct names of the functions that a statement calls, in lowercase."""
    return F.filter(
        _distinct_words(outline, _CALL, 1),
        lambda name: ~name.isin(_NON_FUNCTION_KEYWORDS),
    )


def date_units(outline: Column) -> Column:
    """Return the distinct calendar units used in date truncation or EXTRACT calls."""
    return _distinct_words(outline, _DATE_UNIT, 2)


def keyword_count(outline: Column, keyword: str) -> Column:
    """Count the occurrences of a keyword outside quotes and comments."""
    return F.regexp_count(F.lower(outline), F.lit(rf"{keyword}(?<!\w{keyword})(?!\w)"))


def has_risky_pattern(outline: Column) -> Column:
    """Return true if a statement uses ``SELECT *`` or ``CROSS JOIN``."""
    code = F.lower(outline)
    return code.rlike(r"select(?<!\wselect)\s*+\*") | code.rlike(
        r"cross(?<!\wcross)\s++join(?!\w)"
    )


def reads_whole_table(outline: Column) -> Column:
    """Return true for a single SELECT with no JOIN, WHERE or HAVING clause."""
    where_count, join_count, having_count, select_count = (
        keyword_count(outline, keyword)
        for keyword in ("where", "join", "having", "select")
    )
    return (
        (where_count == 0)
        & (join_count == 0)
        & (having_count == 0)
        & (select_count == 1)
    )
