"""Tests for column expressions on hand-written and random text. Malformed SQL is synthetic."""

import json
import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metriclode.functions import (
    audit,
    json_nodes,
    metric_rules,
    metric_wording,
    prompts,
    sql_text,
)
from metriclode.functions.metric_meaning import canonicalize_metric_logic
from metriclode.functions.sql_outline import first_aggregate, named_metrics, sql_outline
from metriclode.functions.sql_tables import load_target, source_tables
from tests.plain_answers import classify_response
from tests.plain_sql import Statement


@pytest.fixture
def evaluate(spark):
    def run(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    return run


def generate_random_texts(fragments, count, max_fragments):
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_sql_normalization_matches_python_reference_on_random_text(evaluate):
    fragments = [
        *"'\"`\\()-/*.<>=!|% \n\tÜ😀\xa0",
        "--",
        "/*",
        "*/",
        "Ab",
        "_c1",
        "12",
        "3.5",
        "()",
        "''",
    ]
    texts = generate_random_texts(fragments, 20_000, 9)

    def normalize(text):
        normalizers = [
            sql_text.canonical_sql,
            sql_text.query_shape,
            sql_text.expression_logic,
        ]
        return F.when(
            sql_text.is_well_formed(text), F.array(*(fn(text) for fn in normalizers))
        )

    for text, actual in evaluate(normalize, texts).items():
        sql = Statement(text)
        assert actual == (
            [" ".join(sql.tokens), sql.shape, sql.logic] if sql.well_formed else None
        ), text


def test_json_parsing_matches_python_reference_on_random_text(evaluate):
    fragments = [
        *"{}[],:\"\\'1 \n",
        '"a"',
        '"a":',
        '"b":"\'"',
        "null",
        "{}",
        '"a":{"c":[1,"2"]}',
        "-0.5",
    ]
    texts = ["{" + text + "}" for text in generate_random_texts(fragments, 20_000, 5)]
    actual = evaluate(
        lambda text: json_nodes.node_text(json_nodes.parse_json_object(text)), texts
    )
    for text, json_text in actual.items():
        assert (json_text and json.loads(json_text)) == classify_response(text, None)[
            "document"
        ], text


def test_pathological_input_is_parsed_in_linear_time(evaluate):
    texts = ["/* " * 200_000, "\\'" * 300_001, "(" * 500_000, "a." * 300_000 + "("]
    assert set(evaluate(sql_text.expression_logic, texts).values()) == {None}
    responses = ["{" * 500_000, '{"' + '\\"' * 300_000 + "}"]
    actual = evaluate(
        lambda text: json_nodes.parse_json_object(prompts.extract_json_block(text)),
        responses,
    )
    assert set(actual.values()) == {None}


def test_extracts_aliased_aggregate_select_items_as_metrics(evaluate):
    expected = {
        "SELECT (SUM(t.a) + 1) / 2 AS Half, SUM(b) c, d AS e": [
            ("Half", "( sum ( a ) + 1 ) / 2")
        ],
        "SELECT 1 + (SELECT MAX(a) FROM u) AS x, CAST(MIN(b) AS INT64) FROM t": [],
        "SELECT DISTINCT COUNT(*) AS `All Rows` FROM t, u AS v": [
            ("All Rows", "count ( * )")
        ],
        "SELECT e.from, COUNT(*) AS n FROM p.d.mail e GROUP BY 1": [
            ("n", "count ( * )")
        ],
        "SELECT e . where, MAX(a) AS m, 1. FROM t, UNNEST(MIN(b)) AS u": [
            ("m", "max ( a )")
        ],
    }
    actual = evaluate(lambda text: named_metrics(sql_outline(text)), expected)
    assert {
        text: [metric[:2] for metric in metrics] for text, metrics in actual.items()
    } == expected
    unaliased = {"SELECT d, SUM(t.a) FROM t": "sum ( a )", "SELECT 1": None}
    assert (
        evaluate(lambda text: first_aggregate(sql_outline(text)), unaliased)
        == unaliased
    )


def test_detects_nested_columns_regardless_of_whitespace(evaluate):
    expected = {
        f"SELECT SUM(t{' ' * 500}.rec.x) AS a": [True],
        "SELECT SUM(t . x) AS a": [False],
    }
    assert (
        evaluate(lambda t: named_metrics(sql_outline(t)).nested_column, expected)
        == expected
    )


def test_extracts_source_and_target_tables(evaluate):
    sources = {
        "SELECT 1 FROM /* x */ `a-1`.B.c JOIN a-1.B.c JOIN`d` ON valid_from = 1": [
            "a-1.B.c",
            "d",
        ],
        "WITH RECURSIVE `R` AS (SELECT 1 FROM r) SELECT 1 FROM f(1) JOIN (SELECT 1 FROM t)": [
            "t"
        ],
        "SELECT 1 FROM b WINDOW a AS (ORDER BY x), b AS (ORDER BY y)": ["b"],
        "SELECT e.from AS sender FROM p /* a.b */ .d. -- c\n t e": ["p.d.t"],
    }
    assert evaluate(source_tables, sources) == sources
    targets = {
        "insert into `a.b` (c) values (1)": "a.b",
        "CREATE VIEW v": None,
        "SELECT 1": None,
    }
    assert evaluate(load_target, targets) == targets


def nest_expression(depth, template, inner):
    return (
        inner
        if not depth
        else template.format(nest_expression(depth - 1, template, inner))
    )


EQUIVALENT_EXPRESSIONS = [
    [
        nest_expression(30, "ABS({})", "SUM(p * q)"),
        f"ROUND({nest_expression(30, 'ABS({})', 'SUM(q * p)')}, 2)",
        nest_expression(30, "ROUND(ABS({}), 1)", "SUM(q * p)"),
    ],
    [
        nest_expression(30, "F(1 + 2 * {})", "MAX(z)"),
        nest_expression(30, "F({} * 2 + 1)", "MAX(z)"),
    ],
    ["SUM(price * qty) * 1.1", "SUM(qty * price) * 1.1", "1.1 * SUM(qty * price)"],
    ["SUM(a + b) + SUM(c)", "SUM(b + a) + SUM(c)", "SUM(c) + (SUM(a) + SUM(b))"],
    ["SUM(a * b + c)", "SUM(c + b * a)"],
    ["MIN((a * b) * c)", "MIN(b * (c * a))"],
    [
        "COUNTIF(a = 1 AND b = 2)",
        "COUNTIF(b = 2 AND a = 1)",
        "COUNTIF((2 = b) AND (a = 1))",
    ],
    ["COUNTIF(a AND b OR c)", "COUNTIF(c OR (b AND a))"],
    ["COUNTIF(a BETWEEN 9 AND 10 AND b)", "COUNTIF(b AND a BETWEEN 9 AND 10)"],
    ["AVG(a + COALESCE(b, 0))", "AVG(IFNULL(b, 0) + a)"],
    [
        "SUM(a)",
        "ROUND(COALESCE(SUM(CAST(IFNULL(t.a, 0) AS NUMERIC)), 0), 2)",
        "(SUM((a)))",
    ],
    [
        "SUM(a) / SUM(b)",
        "SAFE_DIVIDE(SUM(a), SUM(b))",
        "100 * SUM(a) / NULLIF(SUM(b), 0)",
        "ROUND(SAFE_DIVIDE(SUM(a), SUM(b)) * 100, 1)",
        "CASE WHEN SUM(b) != 0 THEN SUM(a) / SUM(b) END",
        "IF(SUM(b) = 0, NULL, SUM(a) / SUM(b))",
    ],
    ["SUM(a + b)", "SUM(b) + SUM(a)", "(SUM(a) + SUM(b)) / 1000"],
    ["SUM(a * b)", "SUM(b * a)"],
    ["AVG(a)", "SUM(a) / COUNT(*)", "ROUND(AVG(a), 2)"],
    ["COUNT(*)", "COUNT(1)"],
    ["COUNT(DISTINCT a)", "APPROX_COUNT_DISTINCT(a)"],
    ["SUM(IF(r = 'x', a, 0))", "SUM(CASE WHEN 'x' = r THEN a END)"],
    ["COUNTIF(r IN ('x', 'y'))", "SUM(CASE WHEN r IN ('y', 'x') THEN 1 ELSE 0 END)"],
    ["SAFE_DIVIDE(SUM(a), SUM(b) - SUM(c))", "SUM(a) / (SUM(b) - SUM(c))"],
    *(
        [expression]
        for expression in [
            "SUM(b) / SUM(a)",
            "AVG(a / b)",
            "SUM(a) * 1.19",
            "SUM(a - b)",
            "SUM(b - a)",
            "SUM(a) / SUM(b) - SUM(c)",
            "SUM(a) + SUM(b) / 1000",
            "SUM(c) - SUM(b) + SUM(a)",
            "SUM(c) - SUM(a) + SUM(b)",
            "MAX(a + b * c)",
            "MAX(b + a * c)",
            "MAX((a + b) * c)",
            "AVG(COALESCE(a, 0))",
            "AVG(a + b)",
            "AVG(COALESCE(a, 0) + COALESCE(b, 0))",
            "COUNTIF(a AND (b OR c))",
            "COUNTIF(a OR b AND c)",
            "COUNTIF(NOT a AND b)",
            "COUNTIF(NOT b AND a)",
            "COUNTIF(NOT (a AND b))",
            "COUNTIF(a BETWEEN 10 AND 9 AND b)",
            "MAX(a / (b * c))",
            "MAX(a / b * c)",
            "MAX(a - (b + c))",
            "MAX(a - b + c)",
            "COUNT(a)",
            "SUM(IF(r = 'X', a, 0))",
            "SUM(IF(r = 'round ( x )', a, 0))",
            "SUM(a) OVER (ORDER BY d)",
        ]
    ),
]


def test_canonicalization_groups_only_equivalent_expressions(evaluate):
    expressions = [
        expression for group in EQUIVALENT_EXPRESSIONS for expression in group
    ]
    canonical = evaluate(
        lambda text: canonicalize_metric_logic(sql_text.expression_logic(text)),
        expressions,
    )
    actual = [
        [e for e in expressions if canonical[e] == canonical[group[0]]]
        for group in EQUIVALENT_EXPRESSIONS
    ]
    assert actual == EQUIVALENT_EXPRESSIONS


def test_describes_metric_logic_in_natural_language(evaluate):
    expected = {
        "SUM(IF(is_ly, net_cost, 0))": "total net cost, last year",
        "SUM(CASE WHEN DATE_DIFF(CURRENT_DATE(), d, MONTH) = 0 THEN a END)": (
            "total a, month to date"
        ),
        "100 * SUM(wins) / NULLIF(SUM(deals), 0)": "total wins as a percentage of total deals",
        "(SUM(a) + SUM(b)) / 1000": "total a plus total b, in thousands",
        "SUM(SUM(cost)) OVER (ORDER BY MIN(d))": "running total of cost",
        "COUNTIF(stage IN ('on_hold', 'a / b'))": (
            "number of rows where stage is 'on_hold' or 'a / b'"
        ),
        "COUNT(DISTINCT IF(cost > 0, user_id, NULL))": (
            "count of distinct user id where cost is above 0"
        ),
    }
    assert (
        evaluate(
            lambda t: metric_wording.describe_logic(sql_text.expression_logic(t)),
            expected,
        )
        == expected
    )


def test_metric_name_falls_back_to_description_only_for_uninformative_aliases(evaluate):
    expected = {"ytd_netCost": "Year To Date Net Cost", "ctr": "Ctr"}
    expected |= dict.fromkeys(["c_f79", "f0_", "qt_x8k2", "n", "_"], "Total Cost")
    assert (
        evaluate(
            lambda alias: metric_wording.metric_name(alias, F.lit("total cost")),
            expected,
        )
        == expected
    )


def test_complexity_score_covers_full_range_and_is_monotonic(spark):
    features_df = spark.createDataFrame(
        list(product(range(11), *[range(4)] * 3)), "f int, j int, w int, c int"
    )
    scored_df = features_df.select(
        "*", metric_rules.complexity_score(*map(F.col, features_df.columns))
    )
    scores = {row[:4]: row[4] for row in scored_df.collect()}
    assert (scores[0, 0, 0, 0], max(scores.values())) == (1, 10)
    for i in range(4):
        incremented = {low: (*low[:i], low[i] + 1, *low[i + 1 :]) for low in scores}
        deltas = {
            scores[high] - scores[low]
            for low, high in incremented.items()
            if high in scores
        }
        assert deltas == {0, 1}


def test_render_prompt_does_not_expand_placeholders_in_values(evaluate):
    template = "{{{name}}} is 100% {name} – é"
    expected = {"{name}": "{{name}} is 100% {name} – é", None: "{} is 100%  – é"}
    assert (
        evaluate(lambda text: prompts.render_prompt(template, name=text), expected)
        == expected
    )


def test_lenient_json_casts_quoted_numbers_and_nulls_type_mismatches(evaluate):
    schema = StructType.fromDDL("a int, b int, c array<double>, d string")
    text = '{"a": "7", "b": "high", "c": [1, "2.5"], "d": "two\nlines"}'
    assert evaluate(lambda t: json_nodes.parse_lenient_json(t, schema), [text])[
        text
    ] == (
        7,
        None,
        [1.0, 2.5],
        "two\nlines",
    )


def test_lookback_cutoff_clamps_to_end_of_shorter_month(spark):
    assert spark.range(1).select(audit.lookback_cutoff(6, date(2024, 8, 31))).first()[
        0
    ] == date(2024, 2, 29)
