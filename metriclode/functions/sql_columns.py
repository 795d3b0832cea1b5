"""Extract column references from SQL expressions and column lineage from table loads.

These functions operate on outlines, see :mod:`metriclode.functions.sql_outline`. No syntax tree is
built: an identifier is classified as a column from the preceding token and the enclosing call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import let
from metriclode.functions.sql_outline import (
    BRACKETED,
    DATE_UNITS,
    ENCODED_BACKTICK,
    first_select_items,
)
from metriclode.functions.sql_text import WORD

# Keywords that precede a value, and keywords that are a value or appear in value position.
_KEYWORDS_BEFORE_VALUE = (
    "all and between by case distinct div else escape from having ilike in interval is like limit "
    "mod not or order partition rlike then when"
).split()
_VALUE_LIKE_KEYWORDS = (
    "current current_date current_datetime current_time current_timestamp end false null over true "
    "unbounded"
).split()
# Keywords after which the rest of the enclosing parentheses is a type or a subquery.
_NESTED_SCOPE_KEYWORDS = ("as", "select", "with")
_NESTED_SCOPE_MARKER = "-"

# Date parts and window frame types, and the argument positions in which they are keywords.
_DATETIME_UNITS = [
    *DATE_UNITS,
    *"microsecond millisecond second minute hour dayofweek dayofyear isoweek isoyear".split(),
    *"date time datetime monday tuesday wednesday thursday friday saturday sunday".split(),
]
_UNIT_ARGUMENTS = [
    "extract(",
    "last_day(,",
    "week(",
    *(
        f"{type_name}_trunc(,"
        for type_name in ("date", "datetime", "time", "timestamp")
    ),
    *(
        f"{type_name}_diff(,,"
        for type_name in ("date", "datetime", "time", "timestamp")
    ),
]
_WINDOW_FRAME_KEYWORDS = ("rows", "range", "groups")

_BACKTICKED = rf"{ENCODED_BACKTICK}\w*+'"
_NAME = rf"(?:{WORD}|{_BACKTICKED})"
_PATH = rf"{_NAME}(?:\s*+\.\s*+{_NAME})*+"
_TOKEN = (
    rf"""(?s)\G\s*+({_PATH}(?:\s*+\()?|\d[\w.]*+|'\w++'|[.@]\s*+\w++|.)(?:"\d++")?"""
)
_TABLE_SEGMENT = rf"(?:[\w-]++|{_BACKTICKED})"
_SOURCE = (
    rf"(?i)(?<![\w.])(?:from|join)(?!\w)\s*+(?=({_TABLE_SEGMENT}(?:\s*+\.\s*+{_TABLE_SEGMENT})*+)"
    rf"\s*+(?:as(?!\w)\s*+)?+({_NAME})?)"
)
_NOT_SELECT = rf"(?:[^\w(.]++|{BRACKETED}|\.\s*+\w*+|(?!select(?!\w))\w++)"
_OUTER_SELECT_BLOCK = rf"(?i)(?:select(?!\w))?{_NOT_SELECT}++"
_ALIAS = rf"(?i)(?<![\w.])as(?!\w)\s*+({_NAME})\s*+\z"
_STAR = rf"""(?i)\A\s*+(?:({_PATH})\s*+\.\s*+)?\*\s*+(?:except\s*+\("1"([^)]*+))?"""


def _pieces(path: Column) -> Column:
    """Split a dotted path or a list into identifiers, preserving case and removing backticks."""

    def decode_identifier(segment: Column) -> Column:
        quoted = F.unhex(F.btrim(segment, F.lit("'"))).cast("string")
        return F.when(segment.startswith("'"), F.replace(quoted, F.lit("`"))).otherwise(
            segment
        )

    return F.transform(
        F.regexp_extract_all(path, F.lit(_TABLE_SEGMENT), 0), decode_identifier
    )


def column_paths(outline: Column) -> Column:
    """Return the distinct columns referenced outside subqueries, each as an array of segments.

    Keywords, functions, types, parameters, and date and interval units are excluded.
    """

    def collect_columns(tokens: Column) -> Column:
        initial = _parser_state(
            F.array(F.lit("")), F.lit(True), F.array().cast("array<string>")
        )
        return F.aggregate(
            F.transform(tokens, lambda _, index: index),
            initial,
            lambda state, index: _consume_token(
                state, tokens[index], F.get(tokens, index + 1)
            ),
        )["found"]

    return F.transform(
        let(F.regexp_extract_all(outline, F.lit(_TOKEN), 1), collect_columns), _pieces
    )


def _parser_state(call_stack: Column, expects_value: Column, columns: Column) -> Column:
    """Build the parser state. Calls are innermost first, with one comma per completed argument."""
    return F.struct(
        call_stack.alias("calls"),
        expects_value.alias("value_is_due"),
        columns.alias("found"),
    )


def _consume_token(state: Column, token: Column, next_token: Column) -> Column:
    call_stack = state["calls"]
    columns = state["found"]
    word = F.lower(token)
    call = call_stack[0]
    outer_calls = F.slice(call_stack, 2, F.size(call_stack))
    precedes_value = word.isin(_KEYWORDS_BEFORE_VALUE) | token.rlike(r"[^\w')]\z")
    is_literal_prefix = F.coalesce(
        next_token.rlike(rf"\A(?!{ENCODED_BACKTICK})'"), F.lit(False)
    )
    is_keyword = (
        word.isin(
            *_KEYWORDS_BEFORE_VALUE, *_VALUE_LIKE_KEYWORDS, *_NESTED_SCOPE_KEYWORDS
        )
        | (word.isin(_DATETIME_UNITS) & call.isin(_UNIT_ARGUMENTS))
        | (word.isin(*_WINDOW_FRAME_KEYWORDS) & (call == "over("))
        | is_literal_prefix
    )
    in_nested_scope = F.exists(
        call_stack, lambda entry: entry.startswith(_NESTED_SCOPE_MARKER)
    )
    is_column = (
        state["value_is_due"]
        & token.rlike(rf"\A{_PATH}\z")
        & ~is_keyword
        & ~in_nested_scope
    )
    return _parser_state(
        F.when(
            token.endswith("("),
            F.array_prepend(call_stack, F.regexp_replace(word, r"\s", "")),
        )
        .when((token == ")") & (F.size(call_stack) > 1), outer_calls)
        .when(
            word.isin(",", "from"),
            F.array_prepend(outer_calls, F.concat(call, F.lit(","))),
        )
        .when(
            word.isin(*_NESTED_SCOPE_KEYWORDS),
            F.array_prepend(outer_calls, _NESTED_SCOPE_MARKER),
        )
        .otherwise(call_stack),
        precedes_value,
        F.when(is_column, F.array_union(columns, F.array(token))).otherwise(columns),
    )


def column_names(outline: Column) -> Column:
    """Return the distinct last segments of the :func:`column_paths`, in lowercase."""
    return F.array_distinct(F.transform(column_paths(outline), _last_path_segment))


def _last_path_segment(path: Column) -> Column:
    return F.lower(F.try_element_at(path, F.lit(-1)))


def outer_selects(outline: Column) -> Column:
    """Return each top-level SELECT, including its clauses up to the next one."""
    blocks = F.regexp_extract_all(outline, F.lit(_OUTER_SELECT_BLOCK), 0)
    return F.filter(blocks, lambda block: block.rlike(r"(?i)\Aselect(?!\w)"))


def aliased_sources(select: Column, tables: Column) -> Column:
    """Return ``(table, alias)`` for each of ``tables`` that a SELECT directly reads or joins."""

    def parse_sources(clauses: Column) -> Column:
        names, aliases = (
            F.regexp_extract_all(clauses, F.lit(_SOURCE), group) for group in (1, 2)
        )
        return F.zip_with(
            names,
            aliases,
            lambda name, alias: F.struct(
                F.array_join(_pieces(name), ".").alias("table"),
                _last_path_segment(_pieces(alias)).alias("alias"),
            ),
        )

    sources = let(F.regexp_replace(select, BRACKETED, "()"), parse_sources)
    return F.filter(sources, lambda source: F.array_contains(tables, source["table"]))


def _resolve_qualifier(qualifier: Column, sources: Column) -> Column:
    """Resolve a qualifier to a source table by alias, then by table name; null if none matches."""

    def prefix_dot(name: Column) -> Column:
        return F.concat(F.lit("."), name)

    by_alias = F.filter(sources, lambda source: source["alias"] == F.lower(qualifier))
    by_name = F.filter(
        sources,
        lambda source: prefix_dot(source["table"]).endswith(prefix_dot(qualifier)),
    )
    return F.get(F.concat(by_alias, by_name), 0)["table"]


def select_outputs(select: Column, sources: Column, primary_table: Column) -> Column:
    """Return the lineage of each SELECT item as ``(name, feeds, star_table, left_out)``.

    An aliased item or a plain column has a ``name``, and ``feeds`` lists the ``table`` and
    ``column`` of its inputs. A wildcard has the ``star_table`` that it expands, with excluded
    columns in ``left_out``. An unqualified column is attributed to ``primary_table``; a column
    whose qualifier matches none of the :func:`aliased_sources` has a null table.
    """

    def resolve_column(path: Column) -> Column:
        def resolve_at(qualifier: Column, index: Column) -> Column:
            return build_column_ref(
                _resolve_qualifier(qualifier, sources), path[index + 1]
            )

        candidates = F.transform(F.slice(path, 1, F.size(path) - 1), resolve_at)
        qualified = F.get(F.filter(candidates, lambda ref: ref["table"].isNotNull()), 0)
        return F.when(
            F.size(path) == 1, build_column_ref(primary_table, path[0])
        ).otherwise(qualified)

    def build_column_ref(table: Column, column: Column) -> Column:
        return F.struct(table.alias("table"), F.lower(column).alias("column"))

    def parse_item(item: Column) -> Column:
        name = F.when(item.rlike(rf"\A\s*+{_PATH}\s*+\z"), item).otherwise(
            F.regexp_extract(item, _ALIAS, 1)
        )
        qualifier, excluded = (
            _pieces(F.regexp_extract(item, _STAR, group)) for group in (1, 2)
        )
        star_table = F.when(F.size(qualifier) == 0, primary_table).otherwise(
            _resolve_qualifier(F.array_join(qualifier, "."), sources)
        )
        return F.struct(
            _last_path_segment(_pieces(name)).alias("name"),
            F.transform(column_paths(item), resolve_column).alias("feeds"),
            F.when(item.rlike(_STAR), star_table).alias("star_table"),
            F.transform(excluded, lambda column: F.lower(column)).alias("left_out"),
        )

    return F.transform(first_select_items(select), parse_item)
