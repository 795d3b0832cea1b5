"""Canonicalize metric logic so that equivalent SQL expressions compare equal.

Canonicalization applies a table of rewrite rules and is a heuristic for finding merge candidates.
It ignores rounding, casts, units, null guards and operand order, which can change a value in edge
cases but not its business meaning. Filters, periods, columns and factors such as a tax rate are
preserved. Anything no rule matches is left unchanged, so identical logic always has the same
canonical form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import let
from metriclode.functions.rewriting import (
    Rule,
    compile_pattern,
    rewrite,
    tokenize_for_rewrite,
    add_depth_tags,
    strip_depth_tags,
)
from metriclode.functions.sql_text import unescape_spaces

_EXPR_START = r"\A| \(| ,| when| then| else| distinct"
_EXPR_END = r" \)| ,| when | then | else | end(?![^ ])|\z"
_NOT_A_CALL = r"(?<=\A|[^\w`]| when| then| else| distinct| and| or)"
_DECIMAL_TYPE = "(?:numeric|bignumeric|float64|double|decimal)"
_NULL_GUARD = "(?:coalesce|ifnull|nvl)"
# Replacing null with zero changes these aggregates, so null guards anywhere inside them are kept.
# Such guards are temporarily uppercased so that the rewrite rules do not match them.
_NULL_SKIPPING_AGGREGATE = "(?:avg|min|max|count|approx_count_distinct)"
_PROTECTED_NULL_GUARD = " COALESCE"

_PROTECT_NULL_GUARDS_RULE: Rule = (
    rf'(?<call> {_NULL_SKIPPING_AGGREGATE} \("(?<level>\d++)"'
    rf'(?: (?!\)"\k<level>"|{_NULL_GUARD} \()[^ ]++)*+) {_NULL_GUARD}(?= \()',
    "${call}" + _PROTECTED_NULL_GUARD,
)

# Rules that preserve the value, apart from precision and null handling.
_NORMALIZATION_RULES: Sequence[Rule] = (
    (r" round \( ARG1(?: , \d+)? \)", " ( ARG1 )"),
    (rf" (?:safe_|try_)?cast \( ARG1 as {_DECIMAL_TYPE} \)", " ( ARG1 )"),
    (rf" {_NULL_GUARD} \( ARG1 , 0(?:\.0+)? \)", " ( ARG1 )"),
    (r" (?:safe|ieee|try)_divide \( ARG1 , ARG2 \)", " ( ( ARG1 ) / ( ARG2 ) )"),
    (r" / nullif \( ARG1 , 0(?:\.0+)? \)", " / ( ARG1 )"),
    (r" iff? \( ARG1 , ARG2 , ARG3 \)", " case when ARG1 then ARG2 else ARG3 end"),
    (r" else null end(?![^ ])", " end"),
    (r" !=", " <>"),
    (
        r" case when ONE1 <?> 0 then(?<factors>(?: ONE \*)*+) ONE2 / ONE1(?: else 0)? end",
        " (${factors} ONE2 / ONE1 )",
    ),
    (
        r" case when ONE1 = 0 then (?:0|null) else(?<factors>(?: ONE \*)*+) ONE2 / ONE1 end",
        " (${factors} ONE2 / ONE1 )",
    ),
    (
        r" sum \( case(?<cases>(?: when PART then PART)++) else 0 end \)",
        " sum ( case${cases} end )",
    ),
    (r" (?:sum|count) \( case when PART1 then 1 end \)", " countif ( PART1 )"),
    (r" (?:sum|count) \( 1 \)", " count ( * )"),
    (r" approx_count_distinct \(", " count ( distinct"),
    (rf"(?<={_EXPR_START}) \( ARG1 \)(?={_EXPR_END})", " ARG1"),
    (rf"{_NOT_A_CALL} \( ONE1 \)", " ONE1"),
    (rf"{_NOT_A_CALL}(?<!/) \( ONE1 / ONE2 \)", " ONE1 / ONE2"),
    (r"(?<!/) sum \( ARG1 \) / count \((?: \*| ARG1) \)(?! over)", " avg ( ARG1 )"),
)

# Rules that drop scale factors (percent, thousands), distribute SUM over its terms, or flatten
# parentheses within a chain of the same associative operator.
_SCALE_FACTOR = r"10{2,9}(?:\.0+)?(?![^ ])"
_PRESENTATION_RULES: Sequence[Rule] = (
    (rf"\A {_SCALE_FACTOR} \*(?= PRODUCT\z)", ""),
    (
        rf"\A(?<head> ONE(?: [*/](?! {_SCALE_FACTOR}) ONE)*+) [*/] {_SCALE_FACTOR}(?=(?: [*/] ONE)*+\z)",
        "${head}",
    ),
    (
        r" sum \( PRODUCT1 (?<sign>\+|-(?= PRODUCT \))) SUM2 \)(?! over)",
        " ( sum ( PRODUCT1 ) ${sign} sum ( SUM2 ) )",
    ),
    (rf"{_NOT_A_CALL}(?<![/%]) \( PRODUCT1 \)", " PRODUCT1"),
    (rf"(?<={_EXPR_START}| \+) \( SUM1 \)(?={_EXPR_END}| [-+] )", " SUM1"),
    (rf"(?<={_EXPR_START}| and| or) \( ALL1 \)(?={_EXPR_END}| and | or )", " ALL1"),
    (rf"(?<={_EXPR_START}| or) \( PART1 \)(?={_EXPR_END}| or )", " PART1"),
)

# (operator, operand pattern, lookbehind, lookahead), from highest to lowest precedence.
_COMMUTATIVE_OPERATORS = (
    ("*", " ONE", rf"{_NOT_A_CALL}(?<![*/%])", ""),
    ("+", " PRODUCT", rf"{_NOT_A_CALL}(?<![-+*/%])", "(?! [*/%])"),
    ("=", " SUM", rf"{_NOT_A_CALL}(?<![-+*/%|])", "(?! [-+*/%|])"),
    ("<>", " SUM", rf"{_NOT_A_CALL}(?<![-+*/%|])", "(?! [-+*/%|])"),
    (",", " ARG", r"(?<= in \()", r"(?= \))"),
    ("and", " TEST", rf"(?<={_EXPR_START}| or)", rf"(?={_EXPR_END}| or )"),
    ("or", " ALL", rf"(?<={_EXPR_START})", rf"(?={_EXPR_END})"),
)


def simplify_logic(logic: Column, extra_rules: Sequence[Rule] = ()) -> Column:
    """Tokenize metric logic and strip rounding, casts, and redundant guards and parentheses."""
    tokens = rewrite(
        rewrite(tokenize_for_rewrite(logic), [_PROTECT_NULL_GUARDS_RULE]),
        [*extra_rules, *_NORMALIZATION_RULES],
    )
    return F.replace(
        tokens, F.lit(_PROTECTED_NULL_GUARD), F.lit(_PROTECTED_NULL_GUARD.lower())
    )


def _sort_operand_chains(
    tokens: Column, operator: str, operand: str, lookbehind: str, lookahead: str
) -> Column:
    """Sort the operands in each outermost chain of a commutative operator."""
    chain = rf"{lookbehind}{operand}(?: \Q{operator}\E{operand})++{lookahead}"
    # The first alternative captures a token that does not start a chain; the second matches a chain.
    segment_pattern = F.lit(compile_pattern(rf"((?!{chain}) [^ ]*+)|{chain}"))

    def sort_if_chain(segment: Column, non_chain_token: Column) -> Column:
        operands = F.sort_array(
            F.regexp_extract_all(segment, F.lit(compile_pattern(operand)), 0)
        )
        return F.when(
            non_chain_token == "", F.array_join(operands, f" {operator}")
        ).otherwise(segment)

    def sort_chains(text: Column) -> Column:
        matches = (
            F.regexp_extract_all(text, segment_pattern, group) for group in (0, 1)
        )
        sorted_text = F.array_join(F.zip_with(*matches, sort_if_chain), "")
        return F.when(text.contains(f" {operator} "), sorted_text).otherwise(text)

    return let(tokens, sort_chains)


def _sort_operands(tokens: Column) -> Column:
    """Sort the operands of all commutative operators, starting from the innermost parentheses."""

    def sort_segment(segment: Column) -> Column:
        for operator_spec in _COMMUTATIVE_OPERATORS:
            segment = _sort_operand_chains(segment, *operator_spec)
        return segment

    def sort_at_depth(text: Column, depth: Column) -> Column:
        boundary = F.format_string(r'(?<= \("%1$d")|(?= \)"%1$d")', depth)
        # Split just inside this depth's parentheses. Only the enclosed segments contain none of them.
        segments = F.transform(
            F.split(text, boundary),
            lambda segment: F.when(F.rlike(segment, boundary), segment).otherwise(
                sort_segment(segment)
            ),
        )
        return F.array_join(segments, "")

    def sort_bottom_up(text: Column) -> Column:
        depths = F.regexp_extract_all(text, F.lit(r' \("(\d++)"'), 1).cast("array<int>")
        return F.aggregate(
            F.sequence(F.array_max(depths), F.lit(1)), text, sort_at_depth
        )

    parenthesized = add_depth_tags(F.concat(F.lit(" ("), tokens, F.lit(" )")))
    return F.regexp_replace(
        strip_depth_tags(let(parenthesized, sort_bottom_up)), r"\A \(| \)\z", ""
    )


def canonicalize_metric_logic(logic: Column) -> Column:
    """Return the canonical form of a metric's logic.

    ``round ( safe_divide ( sum ( b * a ) , sum ( c ) ) , 2 )`` gives ``sum ( a * b ) / sum ( c )``.
    """
    return unescape_spaces(
        F.ltrim(_sort_operands(simplify_logic(logic, _PRESENTATION_RULES)))
    )
