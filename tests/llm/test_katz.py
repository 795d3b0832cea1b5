"""Test the sharded Katz backoff model against a pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from metriclode.llm import jobs
from metriclode.llm.katz import KatzModel, fit_katz, score_corpus
from metriclode.llm.ngram_tables import compute_good_turing_discounts
from metriclode.llm.word_ids import encode_corpus
from tests.llm.corpora import (
    document,
    make_documents_df,
    lowered_words,
    with_conflicting_columns,
)
from tests.support import collect_rows

END_TOKEN = "\n"


def tokenize_with_end_token(text):
    return [*lowered_words(text), END_TOKEN]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(order):
                self.after[history[start:]][word] += 1
        count_of_counts = Counter(
            (len(h), n)
            for h, word_counts in self.after.items()
            for n in word_counts.values()
        )
        self.losses = [
            compute_good_turing_discounts([count_of_counts[k, n] for n in range(7)])
            for k in range(order)
        ]
        self.context = cache(self.context)

    def grams(self, text):
        padded = [END_TOKEN] * (self.order - 1) + tokenize_with_end_token(text)
        return [
            (ngram[:-1], ngram[-1])
            for ngram in zip(*(padded[i:] for i in range(self.order)))
        ]

    def context(self, history):
        counts = self.after[history]
        discounted_counts = {
            w: n - self.losses[len(history)][min(n, 6)] for w, n in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        seen_probs = {word: count / total for word, count in discounted_counts.items()}
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in seen_probs)
            if history
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, history, word):
        seen_probs, backoff = (
            self.context(history) if history in self.after else ({}, 1)
        )
        if word in seen_probs:
            return seen_probs[word]
        return backoff * self.probability(history[1:], word) if history else backoff

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.grams(text))


def generate_zipf_texts(count, seed):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(300)]
    weights = [1 / (rank + 1) ** 1.2 for rank in range(300)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(80))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    """Return a saved and reloaded 4-gram model with many small shards, and its reference model.

    The training data is skewed: one phrase makes up a third of the text.
    """
    texts = generate_zipf_texts(150, seed=0) + ["buy it now " * 20] * 50
    docs_df = with_conflicting_columns(
        make_documents_df(spark, map(document, range(200), texts))
    )
    model = fit_katz(
        encode_corpus(docs_df, block_bytes=3_000), order=4, shard_tokens=300, waves=2
    )
    model.save(model_dir := str(tmp_path_factory.mktemp("model")))
    return KatzModel.load(spark, model_dir), ReferenceKatzModel(texts, order=4)


def compute_text_scores(spark, model, texts):
    docs_df = make_documents_df(spark, map(document, range(len(texts)), texts))
    scored_rows = collect_rows(
        score_corpus(encode_corpus(docs_df, False, model.vocabulary), model)
    )
    return [row["score"] for row in sorted(scored_rows, key=lambda row: row["doc_id"])]


def test_good_turing_discounts_match_hand_computed_values():
    discounts = compute_good_turing_discounts([0, 1200, 300, 120, 60, 36, 20])
    # Katz's cutoff correction is 6 * 20 / 1200 = 0.1; a singleton's adjusted count is 2 * 300 / 1200.
    assert discounts[1] == pytest.approx(1 - (0.5 - 0.1) / 0.9)
    assert discounts[6] == 0
    assert sum(
        a * b for a, b in zip(discounts, [0, 1200, 300, 120, 60, 36])
    ) == pytest.approx(1200)
    assert compute_good_turing_discounts([0, 0, 9, 0, 0, 0, 0])[1:6] == [0.5] * 5


def test_reference_model_probabilities_sum_to_one(fitted):
    _, reference = fitted
    vocabulary = [*reference.after[()], "never seen"]
    for history in [
        (END_TOKEN,) * 3,
        ("w0", "w0", "w1"),
        ("buy", "it", "now"),
        ("x", "y", "w5"),
    ]:
        assert sum(
            reference.probability(history, word) for word in vocabulary
        ) == pytest.approx(1)


def test_split_and_replicated_shards_match_reference_scores(spark, fitted):
    model, reference = fitted
    texts = generate_zipf_texts(40, seed=0) + generate_zipf_texts(400, seed=1)
    texts += ["BUY it now", "buy it w0 new w1", ""]
    assert compute_text_scores(spark, model, texts) == pytest.approx(
        [*map(reference.score, texts)], rel=1e-6
    )


def test_job_matches_reference_on_edge_cases(spark, corpus):
    def is_held_out(doc):
        return (
            doc["doc_id"] is None or zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
        )

    docs = corpus.rows("documents")
    reference = ReferenceKatzModel(
        [doc["text"] for doc in docs if not is_held_out(doc)], order=3
    )
    unigram_counts = reference.after[()]
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    expected = [
        {
            "doc_id": doc["doc_id"],
            "held_out": is_held_out(doc),
            "n_tokens": len(tokens),
            "n_known": sum(token in unigram_counts for token in tokens),
            "train_tokens": unigram_counts.total(),
            "base_score": sum(
                math.log10((unigram_counts[token] + 0.1) / smoothed_total)
                for token in tokens
            ),
            "score": reference.score(doc["text"]),
        }
        for doc, tokens in ((doc, tokenize_with_end_token(doc["text"])) for doc in docs)
    ]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (str(row["doc_id"]), row["base_score"]))

    actual = sort_rows(collect_rows(jobs.katz_scores(spark, corpus.dir)))
    assert actual == [
        row
        | {name: pytest.approx(row[name], rel=1e-6) for name in ("base_score", "score")}
        for row in sort_rows(expected)
    ]
