"""Test stores, topics, CSV ingestion and the shared working directory."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ladderworks.functions.json_text import encode_object
from ladderworks.session import shared_folder, streaming_session, work_folder
from ladderworks.sources import tables
from ladderworks.sources.csv_files import read_csv_files
from ladderworks.sources.daily_log import DailyLog
from ladderworks.sources.files import Folder
from ladderworks.sources.replay import ReplayTable
from ladderworks.sources.stores import (
    AppendStore,
    LookupStore,
    MergeStore,
    ReplaceStore,
    SnapshotStore,
)
from ladderworks.sources.topics import FolderTopic, KafkaTopic, open_topic
from ladderworks.streaming.job import get_batch_sizes
from tests.support import (
    assert_same_rows,
    at,
    split_into_batches,
    list_parquet_files,
    create_dataframe,
    count_rows_read,
    settings_of,
    to_tuples,
)

RECORD_SCHEMA = "player string, tier string, kills bigint"
UPDATE_SCHEMA = f"seq bigint, {RECORD_SCHEMA}"


def inject_failure(df):
    return df.filter(F.raise_error(F.lit("disk full")).isNull())


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (MergeStore, [("a", "Iron", 7), ("b", "Gold", 2), ("c", None, 1)]),
        (ReplaceStore, [("a", None, None), ("b", "Gold", 2), ("c", None, 1)]),
    ],
)
def test_upserts_are_order_independent_and_override_loaded_rows(
    spark, tmp_path, kind, expected
):
    store = kind(spark, tmp_path, RECORD_SCHEMA, ["player"])
    assert store.read().collect() == []
    batches = [
        [(3, "a", None, None)],
        [(-9, "a", "Iron", 6), (2, "a", None, 7), (4, "c", None, 1)],
    ]
    for batch_id, batch in enumerate(batches * 2):
        store.upsert(
            create_dataframe(spark, UPDATE_SCHEMA, batch),
            f"batch.{batch_id}",
            F.col("seq"),
        )
    store.load(
        create_dataframe(spark, RECORD_SCHEMA, [("a", "Gold", 5), ("b", "Gold", 2)])
    )
    assert_same_rows(store.read(), expected)
    store.compact()
    assert_same_rows(kind(spark, tmp_path, RECORD_SCHEMA, ["player"]).read(), expected)
    assert len(store.superseded()) == 5


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    store = AppendStore(spark, tmp_path, RECORD_SCHEMA, ["player"])
    df = create_dataframe(spark, RECORD_SCHEMA, [("a", "Gold", 1)])
    with pytest.raises(Exception, match="disk full"):
        store.append(inject_failure(df.repartition(2)), "only")
    assert store.read().count() == 0
    store.append(df, "only")
    store.append(df, "only")
    assert store.read().count() == 1


def test_compaction_limits_part_count_and_preserves_sums(spark, tmp_path):
    store = ReplaceStore(spark, tmp_path, RECORD_SCHEMA, ["player"], summed=["kills"])
    store.fan_in = 3
    for batch_id in [*range(14), 0, 7]:
        store.put(
            create_dataframe(spark, RECORD_SCHEMA, [("a", f"tier {batch_id}", 1)]),
            f"batch.{batch_id}",
        )
    assert_same_rows(store.read(), [("a", "tier 13", 14)])
    parts_read = {Path(name).parent.name for name in store.read().inputFiles()}
    # With a fan-in of 3, the 14 batches compact into parts of 9, 3, 1 and 1 batches.
    assert len(parts_read) == 4
    assert {Path(path).name for path in store.superseded()} == set(
        os.listdir(tmp_path)
    ) - parts_read


def test_each_write_lists_store_directory_once(spark, tmp_path, monkeypatch):
    store = AppendStore(spark, tmp_path, RECORD_SCHEMA, ["player"])
    list_calls = []
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, list_names=Folder.names: list_calls.append(folder)
        or list_names(folder),
    )
    for batch_id in ("first", "second", "second"):
        store.append(
            create_dataframe(spark, RECORD_SCHEMA, [("a", "Gold", 1)]), batch_id
        )
    assert len(list_calls) == 3 and store.read().count() == 2


def test_time_travel_returns_store_state_before_batch(spark, tmp_path):
    store = ReplaceStore(spark, tmp_path, RECORD_SCHEMA, ["player"])
    store.put(create_dataframe(spark, RECORD_SCHEMA, [("a", "Iron", 1)]), "first")
    previous_version = store.before("second")
    store.put(
        create_dataframe(spark, RECORD_SCHEMA, [("a", "Gold", 2), ("b", "Gold", 3)]),
        "second",
    )
    assert_same_rows(previous_version.read(), [("a", "Iron", 1)])
    store.compact()
    assert_same_rows(store.before("second").read(), [("a", "Iron", 1)])
    assert (
        store.before("first").read().count(),
        store.before("third").read().count(),
    ) == (0, 2)


def test_snapshot_replace_is_atomic(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    store.replace({"first": spark.range(1), "second": spark.range(1)}, "monday")
    with pytest.raises(Exception, match="disk full"):
        store.replace(
            {"first": spark.range(2), "second": inject_failure(spark.range(2))},
            "tuesday",
        )
    assert (store.names(), store.read("first").count()) == (["first", "second"], 1)
    store.replace({"first": spark.range(3)}, "tuesday")
    assert (store.names(), store.read("first").count()) == (["first"], 3)


def test_folder_lists_names_with_special_characters_and_rename_never_overwrites(
    spark, tmp_path
):
    folder = Folder(spark, tmp_path)
    names = ["a b", "c,d", "e\nf", "g%20h", "\xe9"]
    assert folder.names() == Folder(spark, tmp_path / "absent").names() == []
    for name in names:
        folder.mark(name)
    with pytest.raises(OSError, match="cannot rename"):
        folder.rename("a b", "c,d")
    assert folder.names() == names


def test_backlog_is_processed_in_bounded_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 1)
    spark.range(30, numPartitions=3).write.parquet(f"{tmp_path}/backlog")
    writer = tables.read_table_stream(
        spark, f"{tmp_path}/backlog", "id bigint"
    ).writeStream.trigger(availableNow=True)
    query = writer.start(format="noop", checkpointLocation=f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert get_batch_sizes(query) == {0: 10, 1: 10, 2: 10}


def test_daily_log_deduplicates_rows(spark, tmp_path):
    schema = "id bigint, at timestamp"
    log = DailyLog(spark, tmp_path, schema, ["id"], "at")
    rows = [(1, at()), (2, at(hours=-1)), (3, at(days=9))]
    log.add(create_dataframe(spark, schema, rows[:2] * 2))
    log.add(create_dataframe(spark, schema, rows))
    files_before = list_parquet_files(tmp_path)
    log.add(create_dataframe(spark, schema, rows))
    assert list_parquet_files(tmp_path) == files_before
    assert {path.parent.name for path in files_before} == {
        "day=2025-03-02",
        "day=2025-03-03",
        "day=2025-03-12",
    }
    assert_same_rows(log.read().drop("day"), rows)


@pytest.mark.parametrize("pieces", [1, 2, 5])
def test_split_into_batches_preserves_order_and_all_rows(spark, pieces):
    values = [-(2**63), *[7] * 40, *range(2**62, 2**62 + 20), 2**63 - 1]
    batches = split_into_batches(
        create_dataframe(spark, "seq bigint", [(value,) for value in values]),
        "seq",
        pieces,
    )
    assert len(batches) == pieces
    assert [
        seq for batch_df in batches for (seq,) in sorted(to_tuples(batch_df))
    ] == values


def test_replay_exposes_only_landed_batches(spark, tmp_path):
    df = create_dataframe(spark, "seq bigint", [(seq,) for seq in [1, 2, *[7] * 20, 9]])
    table = ReplayTable(df, "seq", str(tmp_path))
    landed_rows = []
    for batch_id, batch_df in enumerate(split_into_batches(df, "seq")):
        table.land(batch_id)
        landed_rows += to_tuples(batch_df)
        assert_same_rows(
            spark.read.schema(df.schema).parquet(
                str(tmp_path), recursiveFileLookup=True
            ),
            landed_rows,
        )
    assert_same_rows(df, landed_rows)


def test_folder_topic_preserves_per_key_order_across_publishes(spark, tmp_path):
    for num_partitions, start in ((4, 0), (9, 200)):
        player = F.when(F.col("id") % 5 > 0, (F.col("id") % 7).cast("string")).alias(
            "player"
        )
        records_df = spark.range(start, start + 200).select("id", player).repartition(3)
        FolderTopic(spark, tmp_path, num_partitions).publish(
            records_df, "player", encode_object("id"), ["id"]
        )
    messages = FolderTopic(spark, tmp_path).read().orderBy("log_offset").collect()
    assert len(messages) == 400
    assert (
        len(
            {(row.message_key, row.partition_no) for row in messages if row.message_key}
        )
        == 7
    )
    for partition_no in range(4):
        partition_messages = [
            row for row in messages if row.partition_no == partition_no
        ]
        ids = [json.loads(row.payload)["id"] for row in partition_messages]
        assert ids == sorted(ids)
        assert [row.log_offset for row in partition_messages] == list(
            range(len(partition_messages))
        )


def test_publish_does_not_rescan_topic_or_reuse_offsets_after_crash(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, tmp_path, partitions=2)

    def publish(count: int) -> None:
        topic.publish(
            spark.range(count).withColumn("player", F.expr("string(id)")),
            "player",
            F.lit(b"{}"),
            ["id"],
        )

    def write_and_crash(
        writer, path: str, write_parquet=DataFrameWriter.parquet
    ) -> None:
        write_parquet(writer, path)
        if path == topic.path:
            raise OSError("power cut")

    publish(20_000)
    assert count_rows_read(spark, lambda: publish(1)) < 100
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(DataFrameWriter, "parquet", write_and_crash)
        publish(10)
    publish(10)
    assert (
        topic.read().select("partition_no", "log_offset").distinct().count() == 20_021
    )


def test_replay_scan_cost_is_independent_of_batch_count(spark, tmp_path):
    df = tables.write_table(spark.range(30_000).repartition(4), f"{tmp_path}/log")

    def read_all_batches(num_batches: int) -> None:
        assert (
            sum(
                batch_df.count()
                for batch_df in ReplayTable(
                    df, "id", f"{tmp_path}/{num_batches}", num_batches
                ).batches()
            )
            == 30_000
        )

    assert count_rows_read(spark, lambda: read_all_batches(3)) == count_rows_read(
        spark, lambda: read_all_batches(30)
    )


@pytest.mark.parametrize("asked", [0, 1, 150, 4_000])
def test_lookup_returns_only_requested_keys(spark, tmp_path, asked):
    store = LookupStore(spark, tmp_path, "id bigint, version int", ["id"])
    keys_df = spark.range(-asked, asked * 3, 2)
    assert store.read_touched(keys_df).isEmpty()
    for version in range(3):
        store.put(
            spark.range(version * 100, 9_000).withColumn("version", F.lit(version)),
            f"batch.{version}",
        )
        if version == 1:
            store.compact()
    expected = [
        (key, min(key // 100, 2))
        for key in range(-asked, asked * 3, 2)
        if 0 <= key < 9_000
    ]
    assert_same_rows(store.read_touched(keys_df.union(keys_df)), expected)


def test_kafka_topic_converts_to_and_from_connector_schema(spark, tmp_path):
    assert isinstance(
        open_topic(spark, "kafka://broker.invalid:9092/totals"), KafkaTopic
    )
    records_df = create_dataframe(
        spark, "seq bigint, player string", [(2, "a"), (1, "a")]
    )
    outgoing_df = KafkaTopic.to_connector(
        records_df, "player", encode_object("seq"), ["seq"]
    )
    assert to_tuples(outgoing_df) == [(b"a", b'{"seq":1}'), (b"a", b'{"seq":2}')]
    metadata_columns = {
        "topic": F.lit("totals"),
        "partition": F.lit(0),
        "offset": F.lit(2**40),
        "timestamp": F.lit(at()),
    }
    incoming_df = KafkaTopic.from_connector(outgoing_df.withColumns(metadata_columns))
    assert incoming_df.dtypes == open_topic(spark, str(tmp_path)).read().dtypes


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = ["" if line_no % 50 == 7 else f"line {line_no}" for line_no in range(3_000)]
    (tmp_path / "large.csv").write_text("\r\n".join(lines), encoding="utf-8-sig")
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        files_df, lines_df = read_csv_files(spark, str(tmp_path))
        assert_same_rows(
            lines_df.join(files_df, "file_id").select("line_no", "line_text"),
            list(enumerate(lines)),
        )


def test_manifest_defines_expected_files(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    for name in ("a b+c%.csv", "unlisted.csv"):
        (tmp_path / "drop" / name).write_text("header\nrow\n")
    manifest = "file_id,file_path,dropped_at\n1,in/a b+c%.csv,2025-03-03T00:00:00Z\n2,gone.csv,2025-03-03T01:00:00Z\n"
    (tmp_path / "manifest.csv").write_text(manifest)
    files_df, lines_df = read_csv_files(
        spark, str(tmp_path / "drop"), str(tmp_path / "manifest.csv")
    )
    assert_same_rows(files_df.drop("file_path"), [(1, at()), (2, at(hours=1))])
    assert_same_rows(lines_df, [(1, 0, "header"), (1, 1, "row")])


def test_work_folders_are_unique_and_under_session_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert Path(work_folder(session, "job")).parent == tmp_path
    assert work_folder(session, "job") != work_folder(session, "job")


def test_state_partitions_scale_with_row_count_in_isolated_session(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    with settings_of(spark, {partitions_key: "5000", timezone_key: "Asia/Tokyo"}):
        small_session, large_session, huge_session = (
            streaming_session(spark, num_rows) for num_rows in (10, 10**9, 10**12)
        )
        assert (
            int(small_session.conf.get(partitions_key))
            == spark.sparkContext.defaultParallelism
        )
        assert [
            session.conf.get(partitions_key)
            for session in (large_session, huge_session, spark)
        ] == ["2000", "5000", "5000"]
        assert small_session.conf.get(timezone_key) == "Asia/Tokyo"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
