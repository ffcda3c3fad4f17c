"""Tests that table writes are atomic and that scratch data is stored in the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from lapledger import runtime
from lapledger.schemas import TableSpec
from lapledger.sources import files
from lapledger.sources.store import BUCKETS_SETTING, TableStore
from tests.support import make_dataframe, sorted_tuples

SCORES = TableSpec.of("scores", "id bigint, score int", "id")
BUCKETED = TableSpec.of("scores", "id bigint, score int", "id", bucket_by="id")


def scores(spark, *rows):
    return make_dataframe(spark, "id bigint, score int", rows)


def test_create_preserves_existing_table(spark, store):
    store.create(SCORES)
    assert store.read("scores").dtypes == list(
        SCORES.columns.items()
    ) and store.is_empty("scores")
    store.append(SCORES, scores(spark, (1, 10)), origin="first")
    store.create(SCORES)
    store.append(SCORES, scores(spark, (2, 20)))
    reopened_store = TableStore(spark, store.root)
    assert sorted_tuples(reopened_store.read("scores")) == [(1, 10), (2, 20)]
    assert reopened_store.notes("scores")["origin"] == "first"


def test_metadata_reflects_latest_commit(store):
    store.create(SCORES)
    for batch_id in range(20):
        store.publish("scores", batch=batch_id)
        assert store.notes("scores") == {"batch": batch_id}
    assert store.names() == ["scores"]


def test_reading_missing_table_fails(store):
    with pytest.raises(LookupError, match="scores"):
        store.read("scores")


def test_uncommitted_and_failed_writes_are_not_visible(spark, store):
    store.create(SCORES)
    store.append(SCORES, scores(spark, (1, 10)))
    store.draft("scores", scores(spark, (2, 20)))
    failing_df = spark.range(8, numPartitions=4).withColumn(
        "score", expr("if(id = 7, raise_error('lost'), 1)")
    )
    for write in (store.append, store.replace, store.upsert):
        with pytest.raises(runtime.JOB_ERRORS, match="lost"):
            write(SCORES, failing_df)
    assert sorted_tuples(store.read("scores")) == [(1, 10)]


def test_reads_have_snapshot_isolation(spark, store):
    store.create(SCORES)
    store.append(SCORES, scores(spark, (1, 10)))
    snapshot_df = store.read("scores")
    store.replace(SCORES, scores(spark, (2, 20)))
    assert (sorted_tuples(snapshot_df), sorted_tuples(store.read("scores"))) == (
        [(1, 10)],
        [(2, 20)],
    )


def test_upsert_replaces_rows_by_key(spark, store):
    store.create(SCORES)
    store.append(SCORES, scores(spark, (1, 10), (9, 90)))
    store.append(SCORES, scores(spark, (3, 30), (4, 40)))
    for _ in range(2):
        store.upsert(SCORES, scores(spark, (4, None), (5, 50)))
        assert sorted_tuples(store.read("scores")) == [
            (1, 10),
            (3, 30),
            (4, None),
            (5, 50),
            (9, 90),
        ]


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, store):
    spark.conf.set(BUCKETS_SETTING, 30)
    store.create(BUCKETED)
    spark.conf.unset(BUCKETS_SETTING)
    store.append(
        BUCKETED,
        spark.range(3000).selectExpr(
            "id * 7919000003 % 1000000000039 AS id", "0 AS score"
        ),
    )
    files_before = set(store.read("scores").inputFiles())
    batch_df = scores(spark, (0, 1), (100 * 7919000003, 1))
    pruned_df = store.read("scores", near=batch_df)
    assert (
        len(files_before) == 30
        and len(pruned_df.inputFiles()) == 2
        and pruned_df.join(batch_df, "id").count() == 2
    )

    store.upsert(BUCKETED, batch_df)
    assert files_before - set(store.read("scores").inputFiles()) == set(
        pruned_df.inputFiles()
    )
    assert sorted_tuples(store.read("scores").groupBy("score").count()) == [
        (0, 2998),
        (1, 2),
    ]


def test_repeated_appends_are_auto_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("lapledger.sources.store._MERGE_FAN_IN", 3)
    store.create(BUCKETED)
    for batch_id in range(10):
        store.append(BUCKETED, scores(spark, (7, batch_id)), batch=batch_id)
    assert len(store.read("scores").inputFiles()) == 2 and store.notes("scores") == {
        "batch": 9
    }
    assert sorted_tuples(store.read("scores")) == [
        (7, batch_id) for batch_id in range(10)
    ]


def test_compact_preserves_rows_and_metadata(spark, store):
    store.create(SCORES)
    for batch_id in range(3):
        store.append(SCORES, scores(spark, (batch_id, 1)), batch=batch_id)
    small_files = sorted(store.read("scores").inputFiles())
    assert store.superseded("scores") == []
    store.compact("scores", ["id"])
    assert store.superseded("scores") == small_files
    assert len(store.read("scores").inputFiles()) == 1
    assert (
        sorted_tuples(store.read("scores")) == [(0, 1), (1, 1), (2, 1)]
        and store.notes("scores")["batch"] == 2
    )


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with runtime.Scratch(spark) as scratch:
        (path,) = scratch.save(spark.range(3, numPartitions=1)).inputFiles()
        assert files.qualify_path(spark, path).startswith(
            spark.sparkContext.getCheckpointDir()
        )
    assert not files.exists(spark, path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
