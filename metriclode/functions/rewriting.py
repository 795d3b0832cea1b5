"""Rewrite SQL expressions by applying pattern rules, at any depth, until a fixed point is reached.

A *rule* is a ``(pattern, replacement)`` pair over space-prefixed tokens. During rewriting, each
parenthesis is tagged with its nesting depth so that patterns can match balanced pairs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from metriclode.functions.columns import let
from metriclode.functions.sql_outline import annotate_bracket_depths
from metriclode.functions.sql_text import spaced_tokens

Rule = tuple[str, str]

_CLAUSE = r"(?:case|when|then|else|end|as)(?![^ ])"
_CONNECTIVE = rf"{_CLAUSE}|(?:distinct|and|or|between|by)(?![^ ])"
_KEYWORD = rf"{_CONNECTIVE}|(?:over|not|in|is|like)(?![^ ])"

# The regex for each rule placeholder. GROUP matches balanced parentheses and their contents.
_PLACEHOLDERS = {
    "ARG": r"(?: (?!as )[^ (),][^ ]*+| GROUP)++",  # a complete function argument
    "PART": rf"(?: (?!{_CLAUSE})[^ (),][^ ]*+| GROUP)++",  # a condition or result of a CASE
    "ONE": rf"""(?: (?!{_KEYWORD})[\w'"`][^ ]*+(?: GROUP(?: over GROUP)?+)?+| GROUP)""",
    "PRODUCT": r" ONE(?: [*/] ONE)*+",
    "SUM": r" PRODUCT(?: [-+] PRODUCT)*+",
    "TEST": rf"(?: between SUM and| (?!{_CONNECTIVE})[^ (),][^ ]*+| GROUP)++",  # a single predicate
    "ALL": r" TEST(?: and TEST)*+",
    "NAME": r" [a-z_]\w*+",
}
_PLACEHOLDER = re.compile(rf" (GROUP|{'|'.join(_PLACEHOLDERS)})(\d?)")
_DEPTH = r'"\d{1,10}"'


def tokenize_for_rewrite(logic: Column) -> Column:
    """Convert an expression to the space-prefixed tokens that :func:`rewrite` expects."""
    return F.concat(F.lit(" "), spaced_tokens(logic))


def add_depth_tags(tokens: Column) -> Column:
    """Append the nesting depth to each parenthesis token."""
    return annotate_bracket_depths(tokens, lead=" ")


def strip_depth_tags(tokens: Column) -> Column:
    """Remove the tags added by :func:`add_depth_tags`."""
    return F.regexp_replace(tokens, r'( [()])"-?\d++"', "$1")


def compile_pattern(pattern: str) -> str:
    """Compile a rule pattern to a regular expression over depth-tagged tokens.

    A numbered placeholder becomes a named capture group on first use and a backreference afterward.
    """
    captured_names: set[str] = set()
    group_ids = count()

    def expand_placeholder(match: re.Match) -> str:
        kind, name = match[1], match[1] + match[2]
        if kind == "GROUP":
            depth = f"<depth{next(group_ids)}>"
            return rf'(?: \((?{depth}"\d++")(?: (?!\)\k{depth})[^ ]++)*+ \)\k{depth})'
        if name in captured_names:
            return rf"\k<{name}>(?![^ ])"
        subpattern = _PLACEHOLDER.sub(expand_placeholder, _PLACEHOLDERS[kind])
        if name == kind:
            return f"(?:{subpattern})"
        captured_names.add(name)
        return f"(?<{name}>{subpattern})"

    return _PLACEHOLDER.sub(
        expand_placeholder, re.sub(r'\\[()](?!")', lambda m: m[0] + _DEPTH, pattern)
    )


def rewrite(tokens: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order, repeating until a fixed point is reached.

    Every rule must consume a token that it does not reintroduce, so the text length bounds the
    number of passes needed. Passes after convergence are no-ops.
    """

    def apply_rules_once(state: Column, _: Column) -> Column:
        text = add_depth_tags(state[0])
        for pattern, replacement in rules:
            text = F.regexp_replace(
                text,
                compile_pattern(pattern),
                _PLACEHOLDER.sub(r"${\1\2}", replacement),
            )
        next_state = let(
            strip_depth_tags(text), lambda new: F.array(new, F.nullif(state[0], new))
        )
        return F.when(state[1].isNull(), state).otherwise(next_state)

    def iterate_to_fixed_point(initial: Column) -> Column:
        passes = F.sequence(F.lit(0), F.length(initial))
        return F.aggregate(passes, F.array(initial, initial), apply_rules_once)[0]

    return let(tokens, iterate_to_fixed_point)
