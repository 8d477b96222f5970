from __future__ import annotations

from collections import Counter

import corpus_pipeline
from sparksignal.runtime import materialize
from sparksignal.sources.results import Results
from sparksignal.sources.tables import table_path
from tests.llm.corpus import (
    assert_extra_columns_kept,
    make_documents_df,
    random_text,
    with_clashing_columns,
)
from tests.support import records


def test_each_stage_processes_previous_stage_output(spark):
    long_text = random_text(0, 40_000)
    edge_cases = [
        (0, None),
        (1, ""),
        (2, "123"),
        (3, long_text.upper()),
        (4, long_text),
        (5, f"{long_text} more"),
        *[(6, "twice")] * 2,
    ]
    ids, texts = zip(
        *edge_cases,
        (None, random_text(1, 50)),
        *((doc_id, random_text(doc_id, 900)) for doc_id in range(10, 50)),
    )
    sources, languages = (
        [*values * len(ids)][: len(ids)]
        for values in (["a", "b", "c", None], ["en", None])
    )
    docs_df = with_clashing_columns(
        make_documents_df(spark, texts, doc_id=ids, source=sources, lang=languages)
    )
    columns, outputs = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""))
        outputs[name] = records(docs_df)
    counts = {
        name: Counter(row["doc_id"] for row in rows if not row.get("piece"))
        for name, rows in outputs.items()
    }

    clean_ids = [None, *range(10, 50)]
    assert counts["language_id"] == Counter([3, 4, 5, 6, 6, *clean_ids])
    assert counts["exact_dedup"] == Counter([4, 5, 6, *clean_ids])
    assert counts["simhash_near_dedup"] == Counter([4, 6, *clean_ids])
    assert (
        set(counts["source_mixing"]) <= {4, 6, *clean_ids}
        and max(counts["source_mixing"].values()) == 2
    )
    assert counts["best_fit_packing"] == counts["source_mixing"]
    assert_extra_columns_kept(outputs["source_mixing"])


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(table_path(str(tmp_path), "documents"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(
        packed_df.columns
    )


def test_rerun_skips_completed_stages_for_same_input(spark, tmp_path, monkeypatch):
    def record_call(_, docs_df, folder):
        calls.append(folder)
        return docs_df

    calls = []
    folders = [str(tmp_path / name) for name in ("one", "other")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("counted", record_call)])
    for folder in folders:
        make_documents_df(spark, [folder]).write.parquet(
            table_path(folder, "documents")
        )
        for _ in range(2):
            assert (
                corpus_pipeline.run_with_checkpoints(
                    spark, folder, str(tmp_path / "out")
                )
                .first()
                .text
                == folder
            )
    assert calls == folders


def test_checkpointed_stages_preserve_map_column(spark, tmp_path):
    docs_df = make_documents_df(spark, [random_text(i % 8, 60) for i in range(10)])
    docs_df.selectExpr("*", "map('origin', doc_id) AS metadata").write.parquet(
        table_path(str(tmp_path), "documents")
    )
    packed_df = corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    mixed_rows = Results(spark, str(tmp_path / "out")).read("source_mixing").collect()
    assert mixed_rows and all(
        row.metadata == {"origin": row.doc_id} for row in mixed_rows
    )
    assert packed_df.count() == len(mixed_rows)
