"""Test the pipeline from documents to packed sequences. The documents and the secret in one of them are synthetic."""

import corpus_pipeline
from lapledger.runtime import materialize
from tests.llm.corpus import random_text, table
from tests.support import sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string"


def write_tables(spark, output_dir, texts, benchmark):
    rows = [
        (doc_id, text, None, "web", text and len(text), "mine")
        for doc_id, text in texts
    ]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    table(spark, "item_id bigint, text string", enumerate(benchmark)).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    labels = [(doc_id, int("#" not in text)) for doc_id, text in texts if text]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: random_text(doc_id, 120) for doc_id in range(30)}
    texts |= {
        doc_id: random_text(doc_id, 120).replace(" ", "## ") for doc_id in range(30, 45)
    }
    texts |= {
        50: None,
        51: "too short",
        52: texts[1],
        53: texts[2] + " and more",
        None: random_text(77, 30),
    }
    texts |= {
        54: f"{random_text(54, 40)} {random_text(99, 20)}",
        55: f"{random_text(55, 1500)} token = 'made-up-value' end",
    }
    write_tables(
        spark, tmp_path, [*texts.items(), (3, texts[3])], [random_text(99, 20)]
    )

    docs, dropped_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = materialize(stage(spark, docs, str(tmp_path)))
        assert stage_output.dtypes == docs.dtypes
        dropped_ids.append(
            [
                doc_id
                for (doc_id,) in sorted_tuples(
                    docs.select("doc_id").exceptAll(stage_output.select("doc_id"))
                )
            ]
        )
        docs = stage_output
    assert dropped_ids == [[*range(30, 45), 50, 51], [3, 52, 53], [54], []]
    texts[55] = texts[55].replace("made-up-value", "[SECRET]")
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in docs.collect()
    )
    assert sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == sorted_tuples(
        corpus_pipeline.pack(spark, docs, "")
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
