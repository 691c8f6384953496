import pyarrow.parquet as pq

import corpus_pipeline
from keepset.plans.storage import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words
from tests.support import make_arrow_table, make_df

SCHEMA = (
    "doc_id bigint, text string, source string, n_chars bigint, kept string, row string"
)


def article(seed):
    return " ".join(f"the {word}" for word in random_words(seed, 60))


def write_benchmark(data_dir, items):
    pq.write_table(
        make_arrow_table(items, "item_id bigint, text string"),
        data_dir / "benchmark.parquet",
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = " ".join(random_words(99, 12))
    write_benchmark(tmp_path, [(1, question)])
    input_rows = [
        (1, f"Home | News\n{article(1)}", "a"),
        (2, f"Home | News\n{article(2)}", "a"),
        (3, f"Home | News\n{article(3)} {question}", "a"),
        (4, f"{article(1)} again", None),
        *[(5, article(5), "b")] * 2,
        (None, article(6), "b"),
        (7, article(7).upper(), "b"),
        *((10 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = make_df(spark, [(*row, None, "mine", "too") for row in input_rows], SCHEMA)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(spark, [], SCHEMA).dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_outputs.append(sorted(docs.collect(), key=lambda row: row.doc_id or 0))

    assert [[row.doc_id for row in rows] for rows in stage_outputs] == [
        [None, 1, 2, 3, 4, 5, 5],
        [None, 1, 2, 3, 4, 5, 5],
        [None, 1, 2, 3, 5],
        [None, 1, 2, 5],
        [None, 1, 2, 5],
    ]
    assert tuple(stage_outputs[3][1]) == (
        1,
        article(1),
        "a",
        len(article(1)),
        "mine",
        "too",
    )
    assert {row.sequence_id for row in stage_outputs[4]} == {0}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_benchmark(tmp_path, [])
    pq.write_table(make_arrow_table([], SCHEMA), tmp_path / "documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.count() == 0 and "sequence_id" in packed_df.columns
