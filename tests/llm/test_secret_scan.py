"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
import time
from functools import cache

import pytest

from metriclode.llm import guess_cost, jobs
from metriclode.llm.guess_cost import min_cost_segmentation
from metriclode.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_dataset,
    document,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_fields, collect_rows

WORD_COSTS = {"summer": 2.5, "horse": 3.0, "sum": 2.0}
# Known secret formats: (regex, capture group to length-check, minimum length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("Summ3r2019", ["word", "date"]),
        ("P@ssw0rd", ["word"]),
        ("31.12.1999", ["date"]),
        ("horsehorsehorse", ["repeat"]),
        ("xxxxxxxxxxxx", ["repeat"]),
        ("qwertyuiop", ["keyboard_walk"]),
        ("k7Zq!horse", ["brute_force", "word"]),
        ("", []),
    ],
)
def test_segmentation_detects_patterns(value, patterns):
    assert [
        segment.pattern for segment in min_cost_segmentation(value, WORD_COSTS)[1]
    ] == patterns


def test_cost_is_minimal_over_all_segmentations():
    rng = random.Random(0)
    parts = ["summer", "sum", "1999", "0101", "asdf", "aa", "ab", "X", "7", "é", "!"]
    for value in ("".join(rng.choices(parts, k=4)) for _ in range(200)):
        matches = list(guess_cost.pattern_matches(value, WORD_COSTS))

        @cache
        def min_cost_from(start, value=value, matches=matches):
            candidates = [(m.end, m.cost) for m in matches if m.start == start]
            for end in range(start + 1, len(value) + 1):
                candidates.append(
                    (end, sum(map(guess_cost.character_cost, value[start:end])))
                )
            total_costs = (
                cost + guess_cost.SEGMENT_JOIN_COST + min_cost_from(end)
                for end, cost in candidates
            )
            return min(total_costs, default=-guess_cost.SEGMENT_JOIN_COST)

        cost, segments = min_cost_segmentation(value, WORD_COSTS)
        assert cost == pytest.approx(min_cost_from(0))
        assert "".join(value[s.start : s.end] for s in segments) == value
    assert min_cost_segmentation("x7", {})[0] == pytest.approx(math.log10(260))


def reference_min_cost(value: str) -> float:
    """Return the minimum guess cost using brute-force, word and repeat costs of all substrings.

    Only valid for values without dates or keyboard walks.
    """

    @cache
    def min_cost(text: str) -> float:
        unsplit_costs = [len(text) * math.log10(26), WORD_COSTS.get(text, math.inf)]
        if repeat := re.fullmatch(r"(.+?)\1+", text):
            unsplit_costs.append(
                min_cost(repeat[1]) + math.log10(len(text) / len(repeat[1]))
            )
        split_points = range(1, len(text))
        return min(
            *unsplit_costs,
            *(
                min_cost(text[:i]) + math.log10(5) + min_cost(text[i:])
                for i in split_points
            ),
        )

    return min_cost(value)


def test_cost_of_rotated_repeats_matches_reference():
    rng = random.Random(1)
    for _ in range(25):
        unit = "".join(
            rng.choices(["sum", "summer", "horse", "pp", "p", "b", "bpbpbp"], k=4)
        )
        value = (unit * 4)[rng.randrange(len(unit)) : -rng.randrange(1, len(unit))]
        assert min_cost_segmentation(value, WORD_COSTS)[0] == pytest.approx(
            reference_min_cost(value)
        )


def test_long_repeated_unit_is_segmented_within_time_limit():
    unit = "".join(
        random.Random(2).choices(string.ascii_letters + string.digits, k=10_000)
    )
    start = time.process_time()
    cost, segments = min_cost_segmentation(unit * 3, WORD_COSTS)
    assert time.process_time() - start < 30
    assert cost == pytest.approx(
        min_cost_segmentation(unit, WORD_COSTS)[0] + math.log10(3), abs=1e-6
    )
    assert [segment.pattern for segment in segments] == ["repeat"]


def test_reports_only_values_with_high_guess_cost(spark, without_broadcasts):
    expected_by_text = {
        "😀 pwd: 'g7#Kq v!x2Lm'.": ["g7#Kq v!x2Lm"],
        "see db://admin:Zk4$u8wQn@example.org/x": ["Zk4$u8wQn"],
        "my password is hV9x%rT2b. Bearer eyJh.bGc1OiJ": ["hV9x%rT2b", "eyJh.bGc1OiJ"],
        "run --token 8fQz1xLp0w; SECRET_KEY = u6Hn!c3Xe": ["8fQz1xLp0w", "u6Hn!c3Xe"],
        "pwd=changeme pwd=xxxxxxxxxxxxxxxx pwd=${DB_PASS_9Z} pwd=12345678": [],
        "the password is unquestionably long": [],
        **{"unquestionably " * repeats: [] for repeats in (2, 3, 4)},
        "pwd: qzvkxwjmtrbhgdln": ["qzvkxwjmtrbhgdln"],
        **{
            f"{prefix} quoted qzvkxwjmtrbhgdln " * 5: []
            for prefix in ("one", "another")
        },
        "SECRET_FOR_THE_STAGING_DATABASE_IN_EUROPE: Zk4$u8wQn": ["Zk4$u8wQn"],
        "token_" * 100_000 + "password is Zk4$u8wQn": ["Zk4$u8wQn"],
        "password=g7Kqvx2Lm": [],
    }
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [document(1, text) for text in expected_by_text])
    )
    assert_conflicting_columns_preserved(rows := collect_rows(scan_secrets(docs_df)))
    assert expected_by_text == {
        row["text"]: [
            row["text"][s["start"] : s["end"]]
            for s in row["secrets"]
            if s["kind"] == "credential"
        ]
        for row in rows
    }


@pytest.mark.parametrize(
    "word", ["internationalization", "pseudopseudohypoparathyroidism"]
)
def test_long_value_is_segmented_without_truncation(spark, word):
    # Synthetic values with a repeat, word or keyboard walk spanning the 128th character.
    expected_patterns = {
        "x" * 200: ["repeat"],
        "x" * 20_000: ["repeat"],
        "😀" * 127 + word: ["repeat", "word"],
        word + "x" * 108 + word: ["word", "repeat", "word"],
        "x" * 123 + "qwertyuiop": ["repeat", "keyboard_walk"],
    }
    docs_df = make_documents_df(
        spark, [document(1, f"pwd: {value} {word}") for value in expected_patterns]
    )
    secrets_by_value = {
        row["text"].split()[1]: row["secrets"]
        for row in collect_rows(scan_secrets(docs_df, 0))
    }
    assert {
        value: secret["patterns"] for value, (secret,) in secrets_by_value.items()
    } == expected_patterns
    assert secrets_by_value["x" * 200][0]["cost"] == pytest.approx(math.log10(26 * 200))
    (placeholder_row,) = collect_rows(
        scan_secrets(make_documents_df(spark, [document(1, "pwd: " + "x" * 200)]))
    )
    assert placeholder_row["secrets"] == []


def test_job_detects_known_secret_formats(spark, corpus, tmp_path):
    texts = [
        "😀 Api_Key' : \""
        + "0a" * 16
        + '" AKIA'
        + "Z" * 12
        + " AKIA"
        + "Z" * 11
        + " "
        + "f" * 31,
        "token=secret = abcdefghij, toKen=abcdefghij, passwd=token=abcdefgh",
        "secret=" + random.Random(0).randbytes(3_000).hex(),
    ]
    docs = corpus.rows("documents") + [document(1, text) for text in texts * 2]

    def build_expected_row(doc):
        findings = sorted(
            (
                match.start(),
                pattern_index,
                f"{kind}:{match.start()}:{match.end()}",
                kind,
            )
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, doc["text"] or "")
            if len(match[group]) >= min_length
        )
        spans = ",".join(finding[2] for finding in findings)
        counts = {
            f"n_{kind}": sum(finding[3] == kind for finding in findings)
            for kind in SECRET_PATTERNS
        }
        digest = hashlib.sha256(spans.encode()).hexdigest()
        return {
            "doc_id": doc["doc_id"],
            **counts,
            "base_sha256": digest,
            "spans": spans,
        }

    rows = collect_rows(jobs.secret_findings(spark, make_dataset(tmp_path, docs).dir))
    assert_same_rows(
        select_fields(rows, *build_expected_row(docs[0])), map(build_expected_row, docs)
    )
