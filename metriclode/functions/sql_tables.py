"""Extract the source and target tables of well-formed SQL statements.

Table names can contain hyphens, so they are parsed from the raw text rather than from tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import is_blank, let
from metriclode.functions.sql_text import (
    BACKTICKED,
    COMMENT,
    TOKEN_SEPARATOR,
    QUOTED,
    WORD,
)


def _keyword_sequence_pattern(keywords: str) -> str:
    """Build a regex for consecutive whole keywords, allowing whitespace or comments after each."""
    return "".join(
        rf"(?:{keyword})(?!\w){TOKEN_SEPARATOR}" for keyword in keywords.split()
    )


_NAME_SEGMENT = rf"(?:(?:\w++|-(?!-))++|{BACKTICKED})"
_NAME = rf"{_NAME_SEGMENT}(?:{TOKEN_SEPARATOR}\.{TOKEN_SEPARATOR}{_NAME_SEGMENT})*+"
_TABLE_PATH = r"\A[\w-]++(?:\.[\w-]++){0,2}\z"

# FROM also occurs inside EXTRACT(part FROM date) and IS [NOT] DISTINCT FROM.
_FROM_IN_EXPRESSION = (
    rf"{_keyword_sequence_pattern('extract')}\({TOKEN_SEPARATOR}{WORD}{TOKEN_SEPARATOR}(?:\([^()]*+\){TOKEN_SEPARATOR})?{_keyword_sequence_pattern('from')}"
    rf"|{_keyword_sequence_pattern('is')}(?:{_keyword_sequence_pattern('not')})?{_keyword_sequence_pattern('distinct from')}"
)
# Fields in a dotted path can themselves be named "from" or "join".
_FIELDS = rf"(?:\s*+\.\s*+{WORD})*+"
_OTHER_TEXT = (
    rf"""[^a-z_'"`/-]++|{_FROM_IN_EXPRESSION}|(?!(?:from|join)(?!\w)){WORD}{_FIELDS}"""
    rf"|(?:{QUOTED}){_FIELDS}|{COMMENT}|[/-]"
)
_NEXT_SOURCE = rf"(?is)\G(?:{_OTHER_TEXT})*+{_keyword_sequence_pattern('from|join')}(?:({_NAME})(?!{TOKEN_SEPARATOR}\())?"

# Matches a CTE name after WITH, or after the closing parenthesis of the previous CTE. The other
# alternatives skip text that must not be searched.
_SUBQUERY_NAME = (
    rf"(?is)(?:{_keyword_sequence_pattern('with')}(?:{_keyword_sequence_pattern('recursive')})?|\){TOKEN_SEPARATOR},{TOKEN_SEPARATOR})({_NAME_SEGMENT}){TOKEN_SEPARATOR}"
    rf"(?:\([\w\s,`]*+\){TOKEN_SEPARATOR})?{_keyword_sequence_pattern('as')}\({TOKEN_SEPARATOR}(?!{_keyword_sequence_pattern('partition|order by')})"
    rf"|{WORD}|{QUOTED}|{COMMENT}"
)
_LOAD_TARGET = (
    rf"(?is)\A{TOKEN_SEPARATOR}(?:{_keyword_sequence_pattern('insert into')}|{_keyword_sequence_pattern('create')}(?:{_keyword_sequence_pattern('or replace')})?"
    rf"{_keyword_sequence_pattern('table')}(?:{_keyword_sequence_pattern('if not exists')})?+)({_NAME})"
)


def _normalize_table_name(name: Column) -> Column:
    return F.regexp_replace(
        name, rf"(?s)`|(?<!\s){TOKEN_SEPARATOR}(\.){TOKEN_SEPARATOR}", "$1"
    )


def source_tables(text: Column) -> Column:
    """Return the distinct FROM and JOIN tables in order of appearance.

    The first is the primary table. Table functions and CTE names are excluded.
    """

    def exclude_ctes(names: Column) -> Column:
        matches = F.array_remove(
            F.regexp_extract_all(text, F.lit(_SUBQUERY_NAME), 1), ""
        )
        cte_names = F.transform(
            matches, lambda name: F.lower(_normalize_table_name(name))
        )
        tables = let(
            cte_names,
            lambda ctes: F.filter(
                names,
                lambda name: name.contains(".")
                | ~F.array_contains(ctes, F.lower(name)),
            ),
        )
        return F.when(
            F.forall(names, lambda name: name.contains(".")), names
        ).otherwise(tables)

    names = F.transform(
        F.regexp_extract_all(text, F.lit(_NEXT_SOURCE), 1), _normalize_table_name
    )
    paths = F.array_distinct(F.filter(names, lambda name: name.rlike(_TABLE_PATH)))
    return let(paths, exclude_ctes)


def load_target(text: Column) -> Column:
    """Return the target table of an INSERT INTO or CREATE TABLE statement; null otherwise."""
    name = _normalize_table_name(F.regexp_extract(text, _LOAD_TARGET, 1))
    return let(name, lambda path: F.when(path.rlike(_TABLE_PATH), path))


def split_table_path(path: Column) -> dict[str, Column]:
    """Split a dotted path from the right into project, dataset and table; empty where missing."""
    segments = F.split(path, r"\.")
    return {
        name: F.coalesce(F.try_element_at(segments, F.lit(index)), F.lit(""))
        for name, index in (
            ("project_name", -3),
            ("dataset_name", -2),
            ("table_name", -1),
        )
    }


def build_table_path(project: Column, dataset: Column, table: Column) -> Column:
    """Join the non-empty segments into a dotted path; null if the table name is blank."""
    segments = (F.nullif(segment, F.lit("")) for segment in (project, dataset, table))
    return F.when(~is_blank(table), F.concat_ws(".", *segments))
