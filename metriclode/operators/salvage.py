"""Recover complete metrics from answers that were truncated at the token limit.

Spark's JSON parsers do not accept truncated input. Instead, a regex tokenizes the text, and a
single fold over the tokens validates the grammar, tracks the path to the metric list and records
each complete object in it. Everything runs in the JVM, in one pass per answer, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metriclode.functions import json_nodes as nodes
from metriclode.functions.columns import let, with_columns_once
from metriclode.operators.answers import (
    LIST_PATHS,
    triage_responses,
    with_response_text,
)
from metriclode.vocabulary import CONSOLIDATION, IDENTIFICATION, STANDARDIZATION

# The JSON fields that hold a metric's id and SQL in each stage.
_ID_AND_SQL_FIELDS = {
    IDENTIFICATION: ("metric_id", "sql_logic"),
    CONSOLIDATION: ("consolidated_metric_id", "consolidated_sql_core"),
    STANDARDIZATION: ("domain_metric_id", "governed_sql_core"),
}

_JSON_START_PATTERN = r"(?s)\A(?:.*?```json)?+[^{]*+(.*)"
_JSON_TOKEN_PATTERN = (
    r'\G[ \t\n\r]*+([{}\[\]:,]|"(?:[^"\\]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    r"|true|false|null|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)

# Token kinds: bracket, colon, member name (N), scalar value (V), comma in an object (;) and comma
# in an array (,). Each kind maps to the kinds that may follow it. Parsing starts in the colon state.
_ALLOWED_NEXT_KINDS = {
    "{": "N}",
    "N": ":",
    ":": "V{[",
    ";": "N",
    "[": "V{[]",
    ",": "V{[",
    **dict.fromkeys("V}]", ";,}]"),
}
_INVALID_KIND = "!"


def filter_truncated_answers(predictions: DataFrame) -> DataFrame:
    """Keep answers that hit the token limit and were rejected for missing or invalid JSON."""
    finish_reason = F.get("response.candidates", 0)["finish_reason"]
    triaged = triage_responses(
        with_response_text(predictions.filter(finish_reason == "MAX_TOKENS"))
    )
    return triaged.filter(F.col("status").isin("no_json", "invalid_json"))


def recover_metrics(answers: DataFrame) -> DataFrame:
    """Return one row per complete object in each truncated answer's metric list.

    Parsing starts at the first brace, after the first ``json`` code fence if there is one, and
    continues while the text is a valid prefix of a JSON object. For duplicate keys the last value
    is used, so a list is discarded if its key appears again. ``metric_json`` is the full object,
    from which ``item_id`` and ``sql_text`` are extracted. Answers with an unknown stage are skipped.
    """
    stage, tokens = F.col("stage"), F.col("tokens")

    def select_by_stage(choices: dict[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(stage == name, choice) for name, choice in choices.items())
        )

    json_text = F.regexp_extract("response_text", _JSON_START_PATTERN, 1)
    tokenized = with_columns_once(
        answers.filter(stage.isin(*LIST_PATHS)),
        tokens=F.regexp_extract_all(json_text, F.lit(_JSON_TOKEN_PATTERN), 1),
        path=select_by_stage(
            {name: F.lit([*path]) for name, path in LIST_PATHS.items()}
        ),
    )

    def extract_object(span: Column) -> Column:
        metric_no, first, last = (span[index] for index in range(3))
        return F.struct(
            metric_no, F.array_join(F.slice(tokens, first + 1, last - first + 1), "")
        )

    complete_objects = F.transform(
        _find_complete_objects(tokens, F.col("path")), extract_object
    )
    metrics = tokenized.select(
        "prediction_id",
        "stage",
        "request_key",
        F.inline_outer(complete_objects).alias("metric_no", "metric_json"),
    ).dropna(subset="metric_no")
    parsed = with_columns_once(
        metrics, root=nodes.parse_json_object_exact(F.col("metric_json"))
    )

    def extract_field(index: int) -> Column:
        stage_nodes = {
            key: nodes.member(parsed.root, names[index])
            for key, names in _ID_AND_SQL_FIELDS.items()
        }
        return let(select_by_stage(stage_nodes), nodes.exact_node_text)

    return parsed.select(
        "prediction_id",
        "metric_no",
        "stage",
        "request_key",
        extract_field(0).alias("item_id"),
        extract_field(1).alias("sql_text"),
        "metric_json",
    )


def _find_complete_objects(tokens: Column, path: Column) -> Column:
    """Return the list position and the first and last token index of each complete object.

    The accumulator holds the previous token's kind (``last``), the stack of unclosed brackets
    (``open``), the number of path segments matched by the outermost brackets (``followed``), the
    current list element's position (``number``) and first token index (``first``), and the
    ``spans`` found so far. Spans are accumulated as a string, which is cheap to copy.
    """

    def build_state(**fields: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def consume_token(acc: Column, index: Column) -> Column:
        token = tokens[index]
        brackets = acc["open"]
        matched_depth = acc["followed"]
        depth = F.length(brackets)
        list_depth = F.size(path) + 1
        is_in_list = (matched_depth == F.size(path)) & (
            F.substring(brackets, list_depth, 1) == "["
        )

        def next_state(kind: Column) -> Column:
            may_be_on_path = (
                (kind == "N") & (depth < list_depth) & (matched_depth >= depth - 1)
            )
            is_on_path = may_be_on_path & (
                _decode_string_token(token) == F.get(path, depth - 1)
            )
            starts_element = is_in_list & (depth == list_depth) & kind.isin(*"V{[")
            ends_object = is_in_list & (depth == list_depth + 1) & (kind == "}")
            element_no = acc["number"] + starts_element.cast("int")
            span = F.format_string(",[%d,%d,%d]", acc["number"], acc["first"], index)
            return build_state(
                last=kind,
                open=F.when(kind.isin(*"{["), F.concat(brackets, kind))
                .when(kind.isin(*"}]"), F.left(brackets, depth - 1))
                .otherwise(brackets),
                followed=F.when(is_on_path, depth)
                .when(may_be_on_path, depth - 1)
                .otherwise(matched_depth),
                number=F.when(is_on_path, 0).otherwise(element_no),
                first=F.when(starts_element, index).otherwise(acc["first"]),
                spans=F.when(is_on_path, "")
                .when(ends_object, F.concat(acc["spans"], span))
                .otherwise(acc["spans"]),
            )

        return let(
            _validate_token_kind(token, acc["last"], F.right(brackets, F.lit(1))),
            next_state,
        )

    zero, empty = F.lit(0), F.lit("")
    initial_state = build_state(
        last=F.lit(":"), open=empty, followed=zero, number=zero, first=zero, spans=empty
    )
    spans = F.aggregate(
        F.transform(tokens, lambda _, index: index), initial_state, consume_token
    )["spans"]
    return F.from_json(
        F.format_string("[%s]", F.substr(spans, F.lit(2))), "array<array<int>>"
    )


def _validate_token_kind(
    token: Column, previous_kind: Column, open_bracket: Column
) -> Column:
    """Return the token's kind if the grammar allows it here, otherwise ``_INVALID_KIND``.

    Every token after an invalid token is also invalid.
    """
    kind = (
        F.when(token.startswith('"') & previous_kind.isin(*"{;"), "N")
        .when(~token.isin(*"{}[]:,"), "V")
        .when(
            token.isin(*"{[:") | F.concat(open_bracket, token).isin("{}", "[]", "[,"),
            token,
        )
        .when(F.concat(open_bracket, token) == "{,", ";")
        .otherwise(_INVALID_KIND)
    )
    transitions = [
        source + target
        for source, targets in _ALLOWED_NEXT_KINDS.items()
        for target in targets
    ]
    return let(
        kind,
        lambda k: F.when(F.concat(previous_kind, k).isin(transitions), k).otherwise(
            _INVALID_KIND
        ),
    )


def _decode_string_token(token: Column) -> Column:
    """Return the unescaped content of a JSON string token."""
    return F.from_json(
        F.concat(F.lit("["), token, F.lit("]")),
        "array<string>",
        nodes.LENIENT_JSON_OPTIONS,
    )[0]
