import random

import corpus_pipeline
from reelstage.sources.scratch import materialize
from tests.llm.support import CONFLICTING_COLUMNS, random_text
from tests.support import frame

CORPUS_SCHEMA = ", ".join(
    [
        "doc_id long",
        *(f"{name} string" for name in ["text", "lang", *CONFLICTING_COLUMNS]),
    ]
)


def make_corpus(spark, data_dir, rows, benchmark_text):
    docs_df = frame(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], CORPUS_SCHEMA
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    frame(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    rng = random.Random(5)
    texts = [random_text(rng, 120) for _ in range(12)]
    benchmark_text = random_text(rng, 30)
    rows = [(n, text, "aa") for n, text in enumerate(texts[:9])]
    rows += [
        (None, texts[9], None),
        (20, None, "aa"),
        (21, "", None),
        (22, "1 2 3", "aa"),
    ]
    rows += [
        (30, texts[0], "aa"),
        rows[1],
        (40, f"{texts[2]} more", "aa"),
        (50, f"{texts[10]} {benchmark_text}", "aa"),
    ]
    docs_df = make_corpus(spark, tmp_path, rows, benchmark_text)
    expected_ids = [row[0] for row in rows]
    input_columns = docs_df.columns
    dropped_ids_per_stage = [[20, 21, 22], [30, 1], [40], [50], []]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_per_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        ), name
        if dropped_ids:
            assert docs_df.columns == input_columns
            assert docs_df.select(*CONFLICTING_COLUMNS).distinct().collect() == [
                tuple(CONFLICTING_COLUMNS)
            ]
    assert all(row.n_tokens == len(row.token_ids) > 120 for row in docs_df.collect())


def test_empty_corpus(spark, tmp_path):
    make_corpus(spark, tmp_path, [], None)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
