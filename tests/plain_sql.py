"""Slow but simple token-based SQL parser in pure Python, used to verify the Spark implementation."""

from __future__ import annotations

import re
from functools import cache
from itertools import accumulate, pairwise

from metriclode.plans.extraction_sql import FLAT_JOBS
from tests.support import Dataset

_TOKEN_PATTERN = re.compile(
    r"""(?P<skip>\s+|--[^\n]*|/\*.*?\*/)|(?P<q>['"`])(?:\\.|(?!(?P=q))[^\\])*(?P=q)"""
    r"""|(?P<open>['"`]|/\*)|\d+(?:\.\d+)?|[A-Za-z_]\w*|<=|>=|<>|!=|\|\||.""",
    re.ASCII | re.DOTALL,
)
_AGGREGATES = {"sum", "count", "countif", "avg", "min", "max", "approx_count_distinct"}
_DATE_UNITS = {"day", "week", "month", "quarter", "year"}
_PAREN_DEPTH_DELTA = {"(": 1, ")": -1}


def is_word(token: str) -> bool:
    return token.isascii() and token.isidentifier()


class Statement:
    def __init__(self, text: str | None):
        self.text = text
        self.found = [
            match for match in _TOKEN_PATTERN.finditer(text or "") if not match["skip"]
        ]
        self.tokens = [m[0].lower() if is_word(m[0]) else m[0] for m in self.found]
        depths = [
            0,
            *accumulate(_PAREN_DEPTH_DELTA.get(token, 0) for token in self.tokens),
        ]
        is_unterminated = any(match["open"] for match in self.found)
        self.well_formed = (
            text is not None and not is_unterminated and min(depths) == depths[-1] == 0
        )

    def at(self, index: int) -> str:
        return self.tokens[index] if 0 <= index < len(self.tokens) else ""

    @property
    def shape(self) -> str:
        return " ".join(
            "?" if token[0] in "0123456789'\"" else token for token in self.tokens
        )

    def unqualified(self, indices: range) -> str:
        def is_qualifier(index: int) -> bool:
            return is_word(self.at(index)) and self.at(index + 1) == "."

        return " ".join(
            self.at(i)
            for i in indices
            if not is_qualifier(i) and not is_qualifier(i - 1)
        )

    @property
    def logic(self) -> str | None:
        return self.well_formed and self.unqualified(range(len(self.tokens))) or None

    def _items(self, start: int, is_list_end) -> list[range]:
        items, depth, index = [], 0, start
        while self.at(index) and not (
            depth == 0 and (self.at(index) == ")" or is_list_end(index))
        ):
            if depth == 0 and self.at(index) == ",":
                items.append(range(start, index))
                start = index + 1
            depth += _PAREN_DEPTH_DELTA.get(self.at(index), 0)
            index += 1
        return [*items, range(start, index)]

    def _is_field(self, index: int) -> bool:
        return self.at(index - 1) == "." and not self.at(index - 2).isdigit()

    def _ends_select_list(self, index: int) -> bool:
        token = self.at(index)
        if self._is_field(index):
            return False
        if token == "from":
            return self.at(index - 1) != "distinct"
        if token == "except":
            return self.at(index + 1) != "("
        return token in (
            ";",
            "union",
            "intersect",
            "where",
            "group",
            "having",
            "order",
            "limit",
        )

    def _aggregate_items(self) -> list[range]:
        aggregate_items = []
        for index in (i for i, token in enumerate(self.tokens) if token == "select"):
            start = index + 1 + (self.at(index + 1) == "distinct")
            for item in self._items(start, self._ends_select_list):
                tokens = [self.at(i) for i in item]
                has_aggregate = any(
                    a in _AGGREGATES and b == "(" for a, b in pairwise(tokens)
                )
                if has_aggregate and "select" not in tokens:
                    aggregate_items.append(item)
        return aggregate_items

    @property
    def first_aggregate(self) -> str | None:
        if not self.well_formed or not (items := self._aggregate_items()):
            return None
        return self.unqualified(
            items[0][:-2] if self.at(items[0][-2]) == "as" else items[0]
        )

    @property
    def metric_items(self) -> list[tuple[str, str, bool]]:
        """Each metric's alias, unqualified expression and whether any column has two qualifiers."""
        return [
            (
                self.found[item[-1]][0].strip("`"),
                self.unqualified(item[:-2]),
                any(self.at(i) == self.at(i + 2) == "." for i in item),
            )
            for item in self._aggregate_items()
            if self.at(item[-2]) == "as"
        ]

    @property
    def metrics(self) -> set[tuple[str, str]]:
        return {(alias, expression) for alias, expression, _ in self.metric_items}

    def _name_at(self, index: int) -> tuple[str | None, str]:
        """Return the table name starting at ``index`` (None if invalid) and the next token."""
        name, end = "", index
        while re.fullmatch(r"[\w.-]+|`.*`", self.at(end), re.ASCII) and (
            end == index or self.found[end].start() == self.found[end - 1].end()
        ):
            name += self.found[end][0].replace("`", "")
            end += 1
        is_table_path = re.fullmatch(r"[\w-]+(\.[\w-]+){0,2}", name, re.ASCII)
        return name if is_table_path else None, self.at(end)

    @property
    def sources(self) -> list[str]:
        non_clause_indices, cte_names = set(), set()
        for index, token in enumerate(self.tokens):
            if token == "extract" and self.at(index + 1) == "(":
                non_clause_indices.add(
                    self._items(index + 2, lambda i: self.at(i) == "from")[0].stop
                )
            if token == "distinct" and self.at(index - 1) in ("is", "not"):
                non_clause_indices.add(index + 1)
            if token == "with":
                start = index + 1 + (self.at(index + 1) == "recursive")
                ctes = self._items(start, lambda i: self.at(i) == "select")
                cte_names |= {self.at(cte.start).strip("`").lower() for cte in ctes}
        candidates = [
            self._name_at(index + 1)
            for index, token in enumerate(self.tokens)
            if token in ("from", "join")
            and index not in non_clause_indices
            and not self._is_field(index)
        ]
        tables = [name for name, next_token in candidates if name and next_token != "("]
        return list(
            dict.fromkeys(name for name in tables if name.lower() not in cte_names)
        )

    @property
    def target(self) -> str | None:
        prefix_pattern = r"(insert into|create( or replace)? table( if not exists)?) "
        prefix_match = re.match(prefix_pattern, " ".join(self.tokens))
        return prefix_match and self._name_at(len(prefix_match[0].split()))[0]

    @property
    def units(self) -> set[str]:
        candidates = set()
        for index, (token, next_token) in enumerate(pairwise(self.tokens)):
            if next_token == "(" and token == "extract":
                candidates.add(self.at(index + 2))
            if next_token == "(" and token in (
                "date_trunc",
                "datetime_trunc",
                "timestamp_trunc",
            ):
                candidates |= {
                    self.at(arg.start)
                    for arg in self._items(index + 2, lambda _: False)[1:2]
                }
        return candidates & _DATE_UNITS


parse_statement = cache(Statement)


@cache
def readable_runs(data: Dataset) -> list[tuple[str, Statement]]:
    """Return (report ID, statement) for each query log row with a report ID and well-formed SQL."""
    runs = (
        (job["report_id"], parse_statement(job["query_text"]))
        for job in data.sql(FLAT_JOBS)
    )
    return [
        (report_id, statement)
        for report_id, statement in runs
        if report_id is not None and statement.well_formed
    ]


def split_table_path(path: str) -> dict[str, str]:
    return dict(
        zip(
            ("project_name", "dataset_name", "table_name"),
            ["", "", *path.split(".")][-3:],
        )
    )
