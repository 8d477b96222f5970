from __future__ import annotations

from tokenizers import Tokenizer, models, pre_tokenizers

from sparksignal.plans import sequences
from sparksignal.sources.tables import load_table
from tests.support import data_folder, records


def _assert_matches_reference_tokenizer(spark, data_dir):
    vocab = {
        row["token"]: row["token_id"]
        for row in records(load_table(spark, data_dir, "token_vocab"))
    }
    tokenizer = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    samples = records(sequences.sample_texts(spark, data_dir), "sample_id")
    tokenized_rows = records(sequences.sample_tokens(spark, data_dir), "sample_id")
    for sample, row in zip(samples, tokenized_rows, strict=True):
        unpadded_ids = [
            vocab["[CLS]"],
            *tokenizer.encode(sample["text"]).ids[:126],
            vocab["[SEP]"],
        ]
        assert row["input_ids"] == unpadded_ids + [vocab["[PAD]"]] * (
            128 - len(unpadded_ids)
        )
        assert row["attention_mask"] == [1] * len(unpadded_ids) + [0] * (
            128 - len(unpadded_ids)
        )
        assert row["label"] == sample["label"]


def test_sample_tokens_match_reference_tokenizer(spark):
    _assert_matches_reference_tokenizer(spark, data_folder("sf0.01"))
