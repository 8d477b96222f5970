"""Predefined corpus queries with production settings, over a directory that holds each input as ``<name>.parquet``.

Where an operator's output is as large as its input, the query returns sizes and digests instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    get,
    lit,
    log1p,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from sparksignal.llm import (
    chat,
    exact_copies,
    language,
    licences,
    mixing,
    neighbours,
    sharding,
    simhash,
)
from sparksignal.llm.columns import lower_ascii, text_or_empty, word_count
from sparksignal.llm.packing import PackingConfig, pack_pieces
from sparksignal.llm.suffixes.passages import remove_repeated_passages
from sparksignal.llm.tokens import tokenize_and_split
from sparksignal.runtime import repartition_to_cores
from sparksignal.sources.tables import table_path

SHARDS = 256
PASSAGE_BYTES = 200
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def normalised_text() -> Column:
    """Return the exact-deduplication key: the text with ASCII letters lowercased."""
    return lower_ascii(text_or_empty())


def training_mix_config() -> mixing.MixConfig:
    """Configure a mix of 1.5x the corpus word count, with round-robin 5:2:1 source weights and at most two copies.

    The probability of an extra copy grows slowly with length, so fragments are upsampled less than full texts.
    """
    return mixing.MixConfig(
        weight=mixing.round_robin_weights((5, 2, 1)),
        size=word_count(col("text")),
        budget=1.5,
        max_copies=2,
        preference=log1p("size"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and one of 256 shards."""
    return sharding.assign_shards(
        read_documents(spark, data_dir), sharding.shard_names(SHARDS)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    allocated_df = mixing.allocate_copies(
        read_documents(spark, data_dir), training_mix_config()
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return allocated_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicated 200-byte substrings, and a digest of the rest."""
    cleaned_df = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), PASSAGE_BYTES
    )
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned_df.select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors_df = spark.read.parquet(table_path(data_dir, "embeddings"))
    neighbours_df = neighbours.find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 100 = 0"), count=10
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and return the sizes and digests of its turns and trained text.

    A digest needs the whole conversation, so all parts of a conversation are formatted in the same task.
    """
    parts_df = chat.format_conversations(turns_df.repartition("conv_id"))
    formatted = col("formatted")
    parsed_part = struct(
        "part",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_trained_text(formatted, col("loss_spans")).alias("trained"),
    )
    chats_df = parts_df.groupBy("conv_id").agg(
        sort_array(collect_list(parsed_part)).alias("parts"),
        F.sum(char_length(formatted)).alias("formatted_chars"),
    )
    chats_df = chats_df.withColumns(
        {"turns": flatten("parts.turns"), "trained": array_join("parts.trained", "")}
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return chats_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        char_length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component at Hamming distance <= 2."""
    documents_df = repartition_to_cores(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    groups_df = simhash.group_near_duplicates(
        documents_df, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, the match position, and all detected licences, space-separated."""
    return licences.scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "licence",
        "dice",
        get("matches", 0)["first_word"].alias("first_word"),
        array_join(sort_array(array_distinct("matches.licence")), " ").alias(
            "licences"
        ),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with a third of the documents held out."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents_df = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    model = language.train_language_model(documents_df.where("NOT held_out"))
    return language.identify_languages(
        repartition_to_cores(documents_df), model
    ).select("doc_id", "held_out", "lang_pred", "score")


def packing_layout(
    documents_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 1,024-token sequences, with a checksum of its token ids.

    Defaults to the byte-level tokenizer in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    config = PackingConfig(SEQUENCE_TOKENS)
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_and_split(
        documents_df, tokenizer_file, EOS_TOKEN_ID, config.longest_piece
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), config
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(
        repartition_to_cores(read_documents(spark, data_dir).select("doc_id", "text"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the largest id among documents with the same text, ignoring ASCII case."""
    documents_df = read_documents(spark, data_dir).select(
        "doc_id", normalised_text().alias("text")
    )
    marked_df = exact_copies.mark_exact_duplicates(
        documents_df, col("text"), keep_largest=True
    )
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2("text", 256).alias("text_sha256"),
    )
