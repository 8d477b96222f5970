from __future__ import annotations

import zlib

import numpy as np
import pytest

from sparksignal.llm import queries
from sparksignal.llm.byte_network import ByteNetwork
from sparksignal.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    load_shared_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import data_folder, physical_plan, records

# Alphabets for two synthetic languages.
LETTERS = {"xa": "abcdefg", "xb": "efgöüßz"}


@pytest.fixture(scope="module")
def labelled(spark):
    languages = list(LETTERS) * 20
    texts = [
        random_text(seed, 60, LETTERS[language])
        for seed, language in enumerate(languages)
    ]
    return with_clashing_columns(
        make_documents_df(
            spark, [*texts, None, "123", "abc"], lang=[*languages, "xc", "xd", None]
        )
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_windows=500, steps=150)


def test_identifies_language_of_held_out_documents(spark):
    expected = {row["doc_id"]: row["lang"] for row in load_shared_rows("documents")}
    actual = records(queries.predicted_languages(spark, data_folder("sf0.01")))
    assert len(actual) == len(expected) and all(
        0 <= row["score"] <= 1 for row in actual
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in actual
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == expected[row["doc_id"]]
                for row in actual
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork(classes=3, widths=(2, 3), filters=2)
    network.weights = {
        name: values.astype(np.float64) for name, values in network.weights.items()
    }
    windows = np.random.default_rng(0).integers(257, size=(4, 12))
    labels = np.array([0, 1, 2, 1])
    for name, gradient in network.gradients(windows, labels).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            network.weights[name][index] += delta
            losses.append(
                -network.log_probabilities(windows)[np.arange(4), labels].mean()
            )
        assert gradient[index] == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        )


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(
        labelled.repartition(5), max_windows=500, steps=150
    )
    assert model.languages == retrained.languages == list(LETTERS)
    np.testing.assert_array_equal(
        model.network.weights["filters"], retrained.network.weights["filters"]
    )


def test_handles_edge_cases_and_scores_full_text(spark, model):
    mostly_xb_text = f"{random_text(1, 5_000, LETTERS['xa'])} {random_text(2, 200_000, LETTERS['xb'])}"
    texts = [
        None,
        "",
        "12 + 3!",
        mostly_xb_text,
        "bad cab dab",
        "bad cab dab",
        "BAD CAB DAB",
    ]
    df = with_clashing_columns(
        make_documents_df(spark, texts, doc_id=[0, 1, 2, None, 4, 4, 6])
    )
    predictions_df = identify_languages(df, model)
    actual = records(predictions_df)
    assert [row["lang_pred"] for row in actual] == [
        "und",
        "und",
        "und",
        "xb",
        "xa",
        "xa",
        "xa",
    ]
    assert [row["score"] for row in actual[:3]] == [0, 0, 0]
    assert [row["score"] for row in actual[5:]] == pytest.approx(
        [actual[4]["score"]] * 2
    )
    assert_extra_columns_kept(actual, "score")

    filtered_df = filter_by_language_score(df, model)
    assert (
        filtered_df.columns == df.columns
        and [row["text"] for row in records(filtered_df)] == texts[3:]
    )
    assert all(
        physical_plan(result_df).count("ArrowEvalPython") == 1
        for result_df in (predictions_df, filtered_df)
    )


def test_handles_empty_input_and_missing_model(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
    assert train_language_model(make_documents_df(spark, [])) is None
    assert (
        identify_languages(make_documents_df(spark, ["abc"]), None).first().lang_pred
        == "und"
    )
    assert (
        filter_by_language_score(make_documents_df(spark, ["abc", "1"]), None).count()
        == 1
    )
