"""Build packed training sequences from raw documents: identify language, deduplicate, mix and pack.

Each stage consumes the full output of the previous one. All stages but the last preserve the input columns, regardless
of their names, and all accept an empty DataFrame. See the operators' docstrings for edge case handling.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from sparksignal.llm import queries
from sparksignal.llm.exact_copies import drop_exact_duplicates
from sparksignal.llm.language import filter_by_language_score, train_language_model
from sparksignal.llm.mixing import mix_sources
from sparksignal.llm.simhash import drop_near_duplicates
from sparksignal.runtime import (
    materialize,
    create_spark_session,
    drop_materialized,
    scratch_scope,
    repartition_to_cores,
)
from sparksignal.sources.results import Results, fingerprint


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep documents whose top probability exceeds 0.5.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a row from training.
    """
    return filter_by_language_score(
        repartition_to_cores(docs), train_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, queries.normalised_text(), keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id per cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Repeated documents keep their id."""
    return mix_sources(docs, queries.training_mix_config())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows' tokens, including repeats, into sequences, one row per chunk. Null text is treated as empty."""
    return queries.packing_layout(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_df = materialize(stage(spark, docs, sf_dir))
        drop_materialized(docs)
        docs = stage_df
    return docs


def run_with_checkpoints(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``output`` and skip stages already completed for this input."""
    result_store = Results(spark, output)
    docs = queries.read_documents(spark, folder)
    # Hash rows as JSON because Spark does not allow hashing map columns.
    source_fingerprint = docs.agg(fingerprint(to_json(struct("*")))).first()[0]
    for stage_name, stage in STAGES:
        if not result_store.has(stage_name, source_fingerprint):
            with scratch_scope(spark):
                result_store.store(
                    stage_name, stage(spark, docs, folder), source=source_fingerprint
                )
        docs = result_store.read(stage_name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--folder", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="where each stage's result is stored"
    )
    run_with_checkpoints(
        create_spark_session("corpus pipeline"), **vars(parser.parse_args())
    ).show()


if __name__ == "__main__":
    main()
