"""Binary classifier for tokenized text: logistic regression on hashed unigrams and bigrams."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sparksignal.functions.numeric import argmax_class, evaluate_once

_NUM_HASH_FEATURES = 2**14
_REG_PARAM = 0.1
# Training stops on convergence; the iteration limit is only a safeguard, set far above what is needed.
_TOLERANCE, MAX_ITERATIONS = 1e-6, 10_000


def _with_terms(tokens_df: DataFrame) -> DataFrame:
    """Add ``_terms``: the unmasked token ids followed by their bigram hashes."""
    unmasked_ids = expr("filter(input_ids, (id, place) -> attention_mask[place] = 1)")
    terms = expr(
        "concat(_pieces, transform(_pieces, (id, place) -> xxhash64(id, get(_pieces, place + 1))))"
    )
    return tokens_df.withColumn("_pieces", evaluate_once(unmasked_ids)).withColumn(
        "_terms", terms
    )


def fit_token_classifier(tokens_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that predicts ``label`` from ``input_ids`` and ``attention_mask``."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    classifier = LogisticRegression(
        regParam=_REG_PARAM, maxIter=MAX_ITERATIONS, tol=_TOLERANCE, family="binomial"
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(_with_terms(tokens_df))


def classify_tokens(model: PipelineModel | None, tokens_df: DataFrame) -> DataFrame:
    """Add the class probabilities as ``scores``, and the ``prediction``. Without a model, both scores are 0.5."""
    if model is None:
        scored_df = tokens_df.withColumn("scores", lit([0.5, 0.5]))
    else:
        scored_df = model.transform(_with_terms(tokens_df))
        scored_df = scored_df.select(
            *tokens_df.columns, vector_to_array(col("probability")).alias("scores")
        )
    return scored_df.withColumn("prediction", argmax_class("scores"))
