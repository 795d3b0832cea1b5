"""Test GRU gradients with finite differences and language predictions with held-out accuracy."""

import zlib

import numpy as np
import pytest

from metriclode.llm import gru, jobs
from metriclode.llm.language_id import (
    LanguageIdentifier,
    TrainingConfig,
    fit_language_identifier,
    identify_languages,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_dataset,
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import Dataset, collect_rows

SHORT_TRAINING = TrainingConfig(steps=40, batch=16)
TO_GREEK = str.maketrans("abcdefghiklmnoprstu", "αβγδεζηθικλμνοπρστυ")


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(w.astype(np.float64) for w in gru.Network.initial(3, 4, rng))
    )
    symbols = rng.integers(0, 4, (9, 5))
    labels = rng.integers(0, 4, 5)
    symbols[6:, 0] = gru.PADDING
    loss, gradients = network.gradient(symbols, labels)
    for name, gradient in gradients._asdict().items():
        for _ in range(5):
            perturbation = rng.normal(0, 1e-7, gradient.shape)
            perturbed_network = network._replace(
                **{name: getattr(network, name) + perturbation}
            )
            loss_delta = perturbed_network.gradient(symbols, labels)[0] - loss
            assert loss_delta == pytest.approx(
                np.sum(gradient * perturbation), rel=1e-3, abs=1e-13
            )


def test_network_uses_bidirectional_context_and_ignores_padding():
    network = gru.Network.initial(4, 3, np.random.default_rng(0))

    def predict_middle(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[:, 1, 0]

    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, gru.PADDING, gru.PADDING)
    )
    assert (
        predict_middle(9, 2, 3)
        != pytest.approx(predict_middle(1, 2, 3))
        != predict_middle(1, 2, 9)
    )


def reference_language_probabilities(network: gru.Network, text: str) -> np.ndarray:
    data = text.encode()
    logits = np.tile(network.bias.astype(float), (len(data), 1))
    for direction, positions in enumerate((range(len(data)), range(len(data))[::-1])):
        state = np.zeros(network.recurrent.shape[-1])
        for position in positions:
            input_proj = network.inputs[direction, :, data[position]]
            hidden_proj = [state @ matrix for matrix in network.recurrent[direction]]
            reset, update = (
                np.clip(input_proj[gate] + hidden_proj[gate], 0, 1) for gate in (0, 1)
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.outputs[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).mean(axis=0)


def test_probabilities_match_single_pass_reference(spark):
    network = gru.Network.initial(5, 3, np.random.default_rng(1))
    texts = [
        generate_text(i, 500)[:size]
        for i, size in enumerate((1, 127, 128, 129, 256, 3_000))
    ]
    docs_df = make_documents_df(
        spark, [document(1, text) for text in [*texts, "é😀" * 70]], partitions=1
    )
    for row in collect_rows(
        identify_languages(docs_df, LanguageIdentifier(("a", "b", "c"), network))
    ):
        actual = [probability for _, probability in row["probabilities"]]
        assert actual == pytest.approx(
            reference_language_probabilities(network, row["text"]), abs=1e-5
        )

    uniform_network = network._replace(outputs=np.zeros_like(network.outputs))
    tied_df = identify_languages(
        docs_df, LanguageIdentifier(("a", "b", "c"), uniform_network)
    )
    assert {row["lang_pred"] for row in collect_rows(tied_df)} == {"a"}


def test_held_out_accuracy_without_label_leakage(spark, data_root, tmp_path):
    docs = Dataset(data_root / "sf0.01").rows("documents")
    true_labels = {
        d["doc_id"]: d["lang"] for d in docs if zlib.crc32(b"%d" % d["doc_id"]) % 3 == 1
    }
    masked_docs = [
        doc | {"lang": "leaked"} if doc["doc_id"] in true_labels else doc
        for doc in docs
    ]
    rows = collect_rows(
        jobs.language_predictions(spark, make_dataset(tmp_path, masked_docs).dir)
    )
    assert {row["doc_id"] for row in rows if row["held_out"]} == true_labels.keys()
    assert {row["lang_pred"] for row in rows} <= {*true_labels.values(), "und"}
    assert sum(
        row["lang_pred"] == true_labels.get(row["doc_id"]) for row in rows
    ) > 0.96 * len(true_labels)


def test_scores_full_text_and_handles_edge_cases(spark):
    examples = [document(i, generate_text(i), lang="latin") for i in range(20)]
    examples += [
        document(i, generate_text(i).translate(TO_GREEK), lang="greek")
        for i in range(20)
    ]
    examples += [
        document(0, generate_text(0), lang=None),
        document(0, "123", lang="digits"),
    ]
    model = fit_language_identifier(
        with_conflicting_columns(make_documents_df(spark, examples)), SHORT_TRAINING
    )
    assert model.languages == ("greek", "latin")
    refit_model = fit_language_identifier(
        make_documents_df(spark, examples[::-1], partitions=1), SHORT_TRAINING
    )
    assert all(map(np.array_equal, model.network, refit_model.network))

    mostly_greek = document(
        1, generate_text(1, 2_000) + generate_text(2, 4_000).translate(TO_GREEK)
    )
    docs = [mostly_greek, document(2, "12 + 3 = 15 😀"), *make_edge_case_documents()]
    rows = collect_rows(
        identify_languages(
            with_conflicting_columns(make_documents_df(spark, docs)), model
        )
    )
    assert_conflicting_columns_preserved(rows, "score")
    assert len(rows) == len(docs)
    for row in rows:
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"], row["probabilities"]) == (
                "und",
                0,
                None,
            )
        elif row["doc_id"] == 1:
            assert (row["lang_pred"], row["score"]) == (
                "greek",
                pytest.approx(0.79, abs=0.03),
            )
        else:
            assert sum(dict(row["probabilities"]).values()) == pytest.approx(1)


def test_predicts_undetermined_without_labeled_training_data(spark):
    docs_df = make_documents_df(spark, [document(1, "some words", lang=None)])
    [row] = collect_rows(identify_languages(docs_df, fit_language_identifier(docs_df)))
    assert (row["lang_pred"], row["score"]) == ("und", 0)
