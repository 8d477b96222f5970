"""Tests for licence detection. The notices in these documents are synthetic and do not license anything."""

from __future__ import annotations

import random
import re
from itertools import pairwise

import pytest

from sparksignal.llm import queries
from sparksignal.llm.licence_templates import COMMON_LICENCES, LicenceTemplate
from sparksignal.llm.licences import scan_licences
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    load_shared_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import data_folder, physical_plan, records


def brute_force_best_dice(text: str, templates) -> float:
    """Return the best Dice score of any template against any passage starting with one of its bigrams (no pruning)."""
    bigrams = list(pairwise(text.split()))
    best_score = 0
    for template in templates:
        template_bigrams = list(pairwise(template.text.split()))
        for passage in (
            set(bigrams[start : start + len(template_bigrams)])
            for start, bigram in enumerate(bigrams)
            if bigram in template_bigrams
        ):
            best_score = max(
                best_score,
                2
                * len(passage & set(template_bigrams))
                / (len(passage) + len(set(template_bigrams))),
            )
    return best_score


def test_pruned_scan_matches_brute_force(spark):
    rng = random.Random(2)
    templates = [
        LicenceTemplate(f"L{size}", " ".join(rng.choices("abcdefg", k=size)))
        for size in (5, 8, 13, 30)
    ]
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(60))) for _ in range(300)]
    actual = records(
        scan_licences(make_documents_df(spark, texts), templates, threshold=0.5),
        "doc_id",
    )
    expected = [
        dice if (dice := brute_force_best_dice(text, templates)) >= 0.5 else None
        for text in texts
    ]
    assert 30 < expected.count(None) < 270
    assert [row["dice"] for row in actual] == pytest.approx(expected)


def test_detects_each_template_embedded_in_other_text(spark):
    comments = [
        template.text.upper().replace(" ", "\n# ") for template in COMMON_LICENCES
    ]
    texts = [
        f"{random_text(1, 30)}\n# {comment} {random_text(2, 9)}" for comment in comments
    ]
    scanned_df = scan_licences(make_documents_df(spark, texts))
    actual = [
        [(match["licence"], match["dice"]) for match in row["matches"]]
        for row in records(scanned_df, "doc_id")
    ]
    assert actual == [[(template.licence, 1.0)] for template in COMMON_LICENCES]
    assert not re.search("Exchange|Python", physical_plan(scanned_df))


def test_handles_edge_cases_ties_and_multiple_notices(spark):
    dual_licence_text = (
        "Released under the MIT Licence. Released under the ISC License."
    )
    long_text = f"{random_text(3, 100_000)} Licensed under CC BY-NC 4.0."
    texts = [
        None,
        "",
        "MIT",
        long_text,
        dual_licence_text,
        dual_licence_text,
        "Licensed under the X License",
    ]
    actual = records(
        scan_licences(
            with_clashing_columns(
                make_documents_df(spark, texts, doc_id=[0, 1, 2, None, 4, 4, 6])
            )
        )
    )
    assert [row["licence"] for row in actual] == [
        None,
        None,
        None,
        "CC-BY-NC-4.0",
        "ISC",
        "ISC",
        None,
    ]
    assert [
        (match["licence"], match["first_word"]) for match in actual[4]["matches"]
    ] == [("ISC", 5), ("MIT", 0)]
    assert_extra_columns_kept(actual, "licence")
    assert scan_licences(make_documents_df(spark, []), COMMON_LICENCES[:1]).count() == 0


def test_query_detects_notices_in_shared_documents_without_false_positives(spark):
    actual = {
        row["doc_id"]: row["licences"]
        for row in records(queries.licence_findings(spark, data_folder("sf0.01")))
    }
    notices = {
        "Released under the MIT License": "MIT",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    }
    for row in load_shared_rows("documents"):
        assert all(
            licence in actual[row["doc_id"]]
            for notice, licence in notices.items()
            if notice in row["text"]
        )
        assert "licen" in row["text"].lower() or not actual[row["doc_id"]]
    assert len(set(actual.values())) > 3
