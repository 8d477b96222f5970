"""Licence detection using the Dice coefficient between the word bigram sets of normalised text and templates.

A notice is usually a small part of a document, so each template is compared with every passage of the same length.
Two sets can reach a coefficient t only if their intersection is at least t/(2-t) times the size of either set. This
bound prunes templates at the document level and leaves most documents with no candidates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    concat,
    exists,
    flatten,
    from_json,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sparksignal.llm.columns import let, text_or_empty, unwrap_rows, wrap_rows
from sparksignal.llm.licence_templates import COMMON_LICENCES, LicenceTemplate

# Templates are sent to the executors as literals in the query plan, so their total length is capped.
MAX_TEMPLATE_CHARS = 2_000_000
# Spelling variants that are normalised before matching.
_WORD_REPLACEMENTS = {"licence": "license", "https": "http"}
_TEMPLATES_SCHEMA = "array<struct<licence:string,length:int,bigrams:array<bigint>>>"


def scan_licences(
    documents: DataFrame,
    templates: Sequence[LicenceTemplate] = COMMON_LICENCES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the best matching ``licence``, its ``dice`` coefficient and all ``matches``, without a shuffle.

    Each match holds the ``licence``, a ``dice`` coefficient of at least ``threshold``, and the passage's zero-based
    offset ``first_word`` and length ``n_words``. Where passages overlap, only the best match is kept, so a notice
    isn't also reported under similar licences. Ties go to the longer template, then to the first identifier. Matching
    ignores case, punctuation and line breaks, and texts are never truncated.

    Texts with no match, including null, empty and single-word texts, get a null licence and coefficient. Rows are
    scanned independently, including duplicates, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    hashed_templates = _prepare_templates(documents.sparkSession, templates)
    matches = let(
        word_bigrams(text_or_empty()),
        lambda bigrams: _find_matches(bigrams, hashed_templates, threshold),
    )
    best_match = get("matches", 0)
    scanned = wrap_rows(documents, matches=matches).withColumns(
        {"licence": best_match["licence"], "dice": best_match["dice"]}
    )
    return unwrap_rows(scanned, "licence", "dice", "matches")


def word_bigrams(text: Column) -> Column:
    """Normalise the text and return a 64-bit hash of each word bigram, in order."""
    text = lower(text)
    for variant, replacement in _WORD_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(replacement))

    def hash_bigrams(words: Column) -> Column:
        return transform(
            F.slice(words, 2, size(words)),
            lambda word, index: xxhash64(words[index], word),
        )

    return let(regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0), hash_bigrams)


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenceTemplate]
) -> list[dict]:
    """Validate the templates and hash their bigrams with the same expression used for documents."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Give templates of 1 to {MAX_TEMPLATE_CHARS} characters in all."
        )
    texts = from_json(
        lit(json.dumps([template.text for template in templates])), "array<string>"
    )
    template_bigrams = spark.range(1).select(transform(texts, word_bigrams)).first()[0]
    if not all(template_bigrams):
        raise ValueError("A template needs at least two words.")
    return [
        {
            "licence": template.licence,
            "length": len(bigrams),
            "bigrams": sorted(set(bigrams)),
        }
        for template, bigrams in zip(templates, template_bigrams)
    ]


def _find_matches(bigrams: Column, templates: list[dict], threshold: float) -> Column:
    vocabulary = sorted(
        {bigram for template in templates for bigram in template["bigrams"]}
    )
    min_overlap_ratio = threshold / (2 - threshold) - 1e-9

    def prune_templates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = size(template["bigrams"]) * min_overlap_ratio
            return (size(known_bigrams) >= min_overlap) & (
                _intersection_size(template["bigrams"], known_bigrams) >= min_overlap
            )

        return F.filter(
            from_json(lit(json.dumps(templates)), _TEMPLATES_SCHEMA), has_min_overlap
        )

    known_bigrams = array_distinct(
        F.filter(bigrams, lambda bigram: bigram.isin(vocabulary))
    )
    passages = transform(
        let(known_bigrams, prune_templates),
        lambda template: _find_matching_passages(bigrams, template, threshold),
    )
    return _drop_overlapping_matches(flatten(passages))


def _intersection_size(left: Column, right: Column) -> Column:
    return size(array_intersect(left, right))


def _find_matching_passages(
    bigrams: Column, template: Column, threshold: float
) -> Column:
    """Return the passages that start with one of the template's bigrams and meet the Dice threshold."""

    def score_passage(start: Column) -> Column:
        passage = F.slice(bigrams, start + 1, template["length"])
        total_size = size(array_distinct(passage)) + size(template["bigrams"])
        return struct(
            template["licence"].alias("licence"),
            (2 * _intersection_size(passage, template["bigrams"]) / total_size).alias(
                "dice"
            ),
            start.alias("first_word"),
            (size(passage) + 1).alias("n_words"),
        )

    starts = transform(
        bigrams,
        lambda bigram, index: when(array_contains(template["bigrams"], bigram), index),
    )
    return F.filter(
        transform(array_compact(starts), score_passage),
        lambda match: match["dice"] >= threshold,
    )


def _drop_overlapping_matches(matches: Column) -> Column:
    """Greedily select non-overlapping matches, ordered from best to worst."""

    def sort_key(match: Column) -> Column:
        return struct(
            (-match["dice"]).alias("dice"),
            (-match["n_words"]).alias("n_words"),
            match.alias("match"),
        )

    def append_if_disjoint(selected: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            offset = match["first_word"] - other["first_word"]
            return (offset < other["n_words"]) & (-offset < match["n_words"])

        return when(exists(selected, overlaps), selected).otherwise(
            concat(selected, array(match))
        )

    empty_matches = array().cast(
        "array<struct<licence:string,dice:double,first_word:int,n_words:int>>"
    )
    return aggregate(
        sort_array(transform(matches, sort_key))["match"],
        empty_matches,
        append_if_disjoint,
    )
