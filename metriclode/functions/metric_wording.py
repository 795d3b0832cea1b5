"""Generate human-readable names and one-sentence definitions from metric logic."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.metric_meaning import simplify_logic
from metriclode.functions.metric_rules import PERIODS
from metriclode.functions.rewriting import Rule, rewrite
from metriclode.functions.sql_text import unescape_spaces

_PERIODS_AGO = r" date_diff \( current_date(?: \( \))? , ARG , NAME1 \)"

_IDIOM_RULES: Sequence[Rule] = (
    (r"\A 100(?:\.0)? \* ONE1 / ONE2\z", " ONE1 as a percentage of ONE2"),
    (r"\A ONE1 / ONE2 \* 100(?:\.0)?\z", " ONE1 as a percentage of ONE2"),
    (r"\A(?: \( ARG1 \)| ONE2) / 1000\z", " ARG1 ONE2 , in thousands"),
    (r"\A(?: \( ARG1 \)| ONE2) / 1000000\z", " ARG1 ONE2 , in millions"),
    (
        r" sum \((?: sum \( ARG1 \)| ARG2) \) over(?= \( order ) ONE",
        " running total of ARG1 ARG2",
    ),
    (r" avg \( ONE1 / ONE2 \)", " average ratio of ONE1 to ONE2"),
    (r" over \( \)", " across all rows"),
    (r" over(?= \() ONE", " over a window of rows"),
    (rf" case when{_PERIODS_AGO} = 0 then PART2 end", " PART2 , NAME1 to date"),
    (rf" case when{_PERIODS_AGO} = 1 then PART2 end", " PART2 , last NAME1"),
    *(
        (f" case when is_{p} then PART1 end", f" PART1 , {label}")
        for p, label in PERIODS.items()
    ),
)
_FUNCTION_RULES: Sequence[Rule] = (
    (r" sum \(((?: ARG| ,)++) \)", " total$1"),
    (r" avg \(((?: ARG| ,)++) \)", " average$1"),
    (r" min \(((?: ARG| ,)++) \)", " lowest$1"),
    (r" max \(((?: ARG| ,)++) \)", " highest$1"),
    (r" count \( \* \)", " number of rows"),
    (r" count \(((?: ARG| ,)++) \)", " count of$1"),
    (r" count_?if \( ARG1 \)", " number of rows where ARG1"),
    (r" (?:coalesce|ifnull) \( ARG1 , ARG2 \)", " ARG1 or ARG2 if missing"),
)
_OPERATOR_RULES: Sequence[Rule] = (
    (r" case when PART1 then PART2", " PART2 where PART1"),
    (r" when PART1 then PART2", " , PART2 where PART1"),
    (r" else ", " , otherwise "),
    (r" end(?![^ ])", ""),
    (r"( not)? in \( ARG1 , ARG2 \)", " is$1 ARG1 or ARG2"),
    (r"( not)? in \(((?: ARG| ,)++) \)", " is$1 one of$2"),
    (r" \+ ", " plus "),
    (r" - ", " minus "),
    (r" \* ", " times "),
    (r" / ", " divided by "),
    (r" = ", " is "),
    (r" <> ", " is not "),
    (r" > ", " is above "),
    (r" < ", " is below "),
    (r" >= ", " is at least "),
    (r" <= ", " is at most "),
)
# Replace underscores and backticks outside string literals with spaces, then normalize spacing.
_CLEANUP_RULES = (
    (r"""\G((?: ['"][^ ]*+|[^_`])*+)[_`]""", "$1 "),
    (r" +([,)])|(\() +", "$1$2"),
    (" +", " "),
)

# Aliases auto-generated by a BI tool or the warehouse, such as c_f79, qt_x8k2, f0_ or n.
_GENERATED_ALIAS = (
    r"(?i)\A(?:_*[a-z]?\d*_*|[a-z]_[0-9a-f]{3,}|(?:t\d+_)?qt_\w+"
    r"|_*(?:c|col|clmn|column|expr|field|metric|calc)_?\d\w*)\z"
)


def describe_logic(logic: Column) -> Column:
    """Describe metric logic as a noun phrase.

    ``sum ( if ( is_ly , cost , 0 ) )`` gives ``total cost, last year``.
    """
    description = reduce(
        rewrite, (_IDIOM_RULES, _FUNCTION_RULES, _OPERATOR_RULES), simplify_logic(logic)
    )
    for pattern, replacement in _CLEANUP_RULES:
        description = F.regexp_replace(description, pattern, replacement)
    return unescape_spaces(F.trim(description))


def format_sentence(description: Column) -> Column:
    """Format a description as a one-sentence definition."""
    return F.concat(F.lit("Measures the "), description, F.lit("."))


def is_generated_alias(alias: Column) -> Column:
    """Return true if an alias looks auto-generated or contains no letters."""
    return alias.rlike(_GENERATED_ALIAS) | ~alias.rlike(r"\p{L}")


def metric_name(alias: Column, description: Column) -> Column:
    """Build a title-case name from the alias, expanding period abbreviations.

    Falls back to the description if the alias is auto-generated.
    """
    period_map = F.create_map(
        *(F.lit(text) for entry in PERIODS.items() for text in entry)
    )
    tokens = F.array_remove(F.split(alias, r"[_\s]+|(?<=[a-z])(?=[A-Z])"), "")
    expanded = F.transform(
        tokens, lambda t: F.coalesce(F.try_element_at(period_map, F.lower(t)), t)
    )
    fallback = F.translate(description, "'\",", "")
    title = F.when(is_generated_alias(alias), fallback).otherwise(
        F.array_join(expanded, " ")
    )
    return F.initcap(title)
