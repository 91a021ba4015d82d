"""Tests for text file sources, stages, batch tables, exports and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmood import scratch
from reelmood.operators.labels import filter_valid_rows, decode_labels
from reelmood.sources.batch_tables import (
    AppendTable,
    PartitionedLog,
    SnapshotTable,
    UpsertTable,
)
from reelmood.sources.documents import DocumentCollection, write_json_lines
from reelmood.sources.review_folders import read_review_folders
from reelmood.sources.stages import Stage
from reelmood.sources.text_files import queries_from_texts, read_label_files
from tests.awkward_data import base64_payload
from tests.support import (
    assert_same_rows,
    breaks_midway,
    get_parquet_mtimes,
    frame,
    stopped,
)

ENTRY_SCHEMA = "orientation string, genre string, value int"
KEY_VALUE_SCHEMA = "key string, value int"


def test_read_review_folders_returns_one_row_per_file_including_empty_files(
    spark, tmp_path
):
    root = tmp_path / "corpus [2024]"
    bodies = {
        "reviews/pos/1_9.txt": "Two\r\nlines, café 🎬\n",
        "reviews/neg/2_1 (copy) 50%+.txt": " padded ",
        "reviews/neg/3_1 empty.txt": "",
        "test_reviews/pos/notes.bak": "stray",
    }
    for name, body in {**bodies, "reviews/unsup/1_0.txt": "no verdict"}.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body.encode())
    expected = [
        (
            f"file:{root}/{name}",
            "test" if "test_" in name else "train",
            name.split("/")[1],
            body,
        )
        for name, body in bodies.items()
    ]
    assert_same_rows(
        read_review_folders(spark, str(root)).drop("modified_at"), expected
    )


def test_read_label_files_preserves_line_order_across_input_splits(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 700})
    lines = [f"{n}\t{n + 1}\t{n:07}\t{base64_payload(['Quiz'])}" for n in range(100)]
    lines = ["\tindex\tID\tGENRE", *lines, "", '100\t101\t"7\t']
    (tmp_path / "labels.tsv").write_text("\r\n".join(lines))
    lines_df = read_label_files(spark, [("train", "pos", str(tmp_path / "labels.tsv"))])

    assert [row.raw_line for row in lines_df.orderBy("line_offset").collect()] == lines
    assert lines_df.select("line_offset").distinct().count() == len(lines)
    assert_same_rows(
        decode_labels(filter_valid_rows(lines_df)).drop("split", "orientation"),
        [(n + 1, n, "ok", ["Quiz"]) for n in range(100)]
        + [(101, None, "missing", ["NA"])],
    )


def test_queries_from_texts_groups_texts_by_query(spark):
    texts_df = queries_from_texts(spark, ["alone", ["first", "second"]])
    assert_same_rows(
        texts_df.select("text_id", "query_id", "body"),
        [(1, 1, "alone"), (2, 2, "first"), (3, 2, "second")],
    )


def test_stage_preserves_special_genre_partition_values(spark, out):
    retained_genres = ["NA", "007", "null"]
    cleared_genres = ["", " ", "Panel Debates", "a/b=c%20", "Café 映画", "{a}*"]
    rows = [("pos", genre, 1) for genre in retained_genres + cleared_genres]
    stage = Stage(spark, out, ENTRY_SCHEMA, ["orientation", "genre"])
    assert_same_rows(stage.write(frame(spark, rows, ENTRY_SCHEMA)), rows)
    stage.write(frame(spark, [], ENTRY_SCHEMA), genre=cleared_genres)
    assert_same_rows(stage.read(), rows[: len(retained_genres)])


def test_stage_overwrites_only_selected_partitions(spark, out):
    stage = Stage(spark, out, ENTRY_SCHEMA, ["orientation", "genre"])
    stage.write(
        frame(spark, [("pos", "A", 1), ("pos", "B", 1), ("neg", "A", 1)], ENTRY_SCHEMA)
    )
    mtimes_before = get_parquet_mtimes(f"{out}/orientation=neg")
    for _ in range(2):
        stage.write(
            frame(spark, [("pos", "A", 2), ("neg", "A", 2)], ENTRY_SCHEMA),
            orientation="pos",
        )
        assert_same_rows(stage.read(), [("pos", "A", 2), ("neg", "A", 1)])
    assert get_parquet_mtimes(f"{out}/orientation=neg") == mtimes_before


def test_stage_read_prunes_unselected_genre_partitions(spark, out):
    stage = Stage(spark, out, ENTRY_SCHEMA, ["orientation", "genre"])
    stage.write(frame(spark, [("pos", "A", 1), ("pos", "B", 2)], ENTRY_SCHEMA))
    for file in Path(out).glob("*/genre=B/*.parquet"):
        file.write_text("corrupted on purpose")
    assert_same_rows(stage.read(genre=["A", "Absent"]), [("pos", "A", 1)])


def test_append_is_atomic_and_idempotent(spark, out):
    table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    df = frame(spark, [("a", 1), ("a", 1)], KEY_VALUE_SCHEMA)
    assert table.read().count() == 0
    table.append(df, 0)
    with stopped():
        table.append(breaks_midway(df), 1)
    df.write.parquet(f"{out}/batch=1/attempt=unmarked")
    assert table.read().count() == 2
    for _ in range(2):
        table.append(df, 1)
        assert table.read().count() == 4


def test_append_table_compacts_batches_without_duplicating_rows(
    spark, out, monkeypatch
):
    table = AppendTable(spark, out, KEY_VALUE_SCHEMA)
    for batch_no in (0, 1, 2, 3, 4, 5, 5, 6):
        # Leave the first batches uncompacted to simulate failures between commit and compaction.
        monkeypatch.setattr(AppendTable, "merge_every", 2 if batch_no > 3 else 99)
        appended_df = table.append(
            frame(spark, [("a", batch_no)], KEY_VALUE_SCHEMA), batch_no
        )
        assert_same_rows(appended_df, [("a", batch_no)])
        assert_same_rows(table.read(), [("a", n) for n in range(batch_no + 1)])
    scanned_dirs = {
        file.split("/out/")[-1].split("/attempt=")[0]
        for file in table.read().inputFiles()
    }
    assert scanned_dirs == {"merged/merged/batch=0", "merged/batch=2", "batch=6"}
    assert table.next_batch_no() == 7
    with pytest.raises(ValueError, match="lacks the batch before 8"):
        table.append(frame(spark, [], KEY_VALUE_SCHEMA), 8)


def test_partitioned_log_compacts_batches_without_losing_rows(spark, out):
    log = PartitionedLog(spark, out, "value int, part bigint")
    for batch_no in (0, 1, 2, 3, 3, 4, 5):
        log.append(
            frame(spark, [(batch_no, -1), (batch_no, batch_no)], log.schema), batch_no
        )
    assert_same_rows(log.read([-1, 4, 99], 5), [*((n, -1) for n in range(6)), (4, 4)])
    assert len(log.read([-1], 5).inputFiles()) == 2
    assert log.read([], 5).isEmpty() and log.read([-1], -1).isEmpty()


def test_snapshot_table_returns_previous_version_until_commit(spark, out):
    def double_values(current_df):
        return current_df.withColumn("value", F.col("value") * 2)

    table = SnapshotTable(spark, out, KEY_VALUE_SCHEMA)
    table.apply(lambda _: frame(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    with stopped():
        table.apply(
            lambda current_df: breaks_midway(double_values(current_df)), label="2024/03"
        )
    assert_same_rows(table.read(), [("a", 1)])
    for _ in range(2):
        assert_same_rows(table.apply(double_values, label="2024/03"), [("a", 2)])


@pytest.mark.parametrize("version, newest", [("batch", 2), ("value", 9)])
def test_upsert_keeps_latest_row_across_compactions(spark, out, version, newest):
    table = UpsertTable(spark, out, KEY_VALUE_SCHEMA, ["key"], version, compact_after=2)
    values = [3, 9, 4, 1, 5, 2]
    for batch_no, value in enumerate(values):
        table.upsert(
            frame(spark, [("hot", value), (f"own{batch_no}", value)], KEY_VALUE_SCHEMA),
            batch_no,
        )
    table.upsert(frame(spark, [("hot", 99)], KEY_VALUE_SCHEMA), 5)
    insert_only_rows = [
        (f"own{batch_no}", value) for batch_no, value in enumerate(values)
    ]
    assert_same_rows(table.read(), [("hot", newest), *insert_only_rows])
    scanned_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert scanned_dirs == {"batch=4", "batch=5"}


def test_write_json_lines_writes_one_object_per_row(spark, out):
    write_json_lines(frame(spark, [("two\nlines", None)], KEY_VALUE_SCHEMA), out)
    assert_same_rows(spark.read.text(out), [('{"key":"two\\nlines","value":null}',)])


@pytest.mark.parametrize("store", ["json", "orc"])
def test_document_collection_appends_in_configured_format(spark, out, store):
    collection = DocumentCollection(store, {"path": out}, KEY_VALUE_SCHEMA)
    collection.append(frame(spark, [("", 1)], KEY_VALUE_SCHEMA))
    collection.append(frame(spark, [("NA", 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(collection.read(spark), [("", 1), ("NA", 2)])


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def get_first_file_path(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    unscoped_path = get_first_file_path(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        scoped_path = get_first_file_path(scratch.materialize(spark.range(3)))
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


def test_iteration_retains_only_latest_materialized_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    state = scratch.materialize_with_size(spark.range(3))
    for _ in range(3):
        state = state.replaced_by(
            lambda previous: scratch.materialize(previous.frame.union(previous.frame))
        )
    assert state.n_rows == 24 and len(list(tmp_path.iterdir())) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "limit, is_small", [(10**7, True), (10**5, False), (10, False)]
)
def test_broadcast_threshold_applies_to_decoded_size(
    spark, monkeypatch, limit, is_small
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", limit)
    compressible_df = spark.range(1000, numPartitions=1).select(
        F.lit("x" * 1000).alias("text")
    )
    assert scratch.materialize_with_size(compressible_df).size.is_small == is_small


def test_large_highly_compressed_table_is_not_broadcast(spark):
    materialized = scratch.materialize_with_size(
        spark.range(200_000).select(F.lit("x" * 1000).alias("text"))
    )
    data_files = [
        Path(file.removeprefix("file://")) for file in materialized.frame.inputFiles()
    ]
    assert sum(file.stat().st_size for file in data_files) < 100_000
    assert not materialized.size.is_small and materialized.n_rows == 200_000
