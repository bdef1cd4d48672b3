"""Test serving full live records through a document collection and an export."""

import json
import math

import pytest
from pyspark.errors import StreamingQueryException

from ladderworks.plans import topic, topic_sql
from ladderworks.sources.files import Folder
from ladderworks.streaming.consumers import GuardedConsumer
from ladderworks.streaming.serving import RecordServer
from tests.support import (
    assert_same_rows,
    at,
    run_batches,
    create_dataframe,
    message,
    get_physical_plan,
    count_rows_shuffled,
    run_sql,
    values_equal,
    to_tuples,
)

# Synthetic messages: a full record, partial updates, a cleared tier, and timestamps of mixed types.
FIRST_BATCH = [
    message(
        1,
        at(),
        player="a",
        tier="Gold",
        kills="2,000",
        deaths=8,
        timestamp=9.5,
        kit={"x": 1, "y": 2},
        on=True,
    ),
    message(2, at(), player="b", tier="Iron", timestamp=10, impact_score="high"),
    message(3, at(), player="c", timestamp=99),
]
SECOND_BATCH = [
    message(4, at(), player="a", deaths=0, kit={"x": [3]}, Kills=None),
    message(5, at(), player="b", tier=7, assists=True, kd_ratio=1.5),
    message(6, at(), player="c", timestamp="100"),
    message(7, at(), player='"d"'),
    message(8, at(), kills=1),
]


def test_upsert_preserves_omitted_fields_after_failed_write(
    spark, tmp_path, monkeypatch
):
    job, (first_df, second_df) = RecordServer(spark, tmp_path), (
        create_dataframe(spark, "stat_messages", rows)
        for rows in (FIRST_BATCH, SECOND_BATCH)
    )
    run_batches(job, tmp_path, first_df)

    def raise_disk_full(folder: Folder, name: str) -> None:
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Folder, "mark", raise_disk_full)
        run_batches(job, tmp_path, second_df)
    run_batches(job, tmp_path, first_df)
    unchanged_fields = {
        "tier": "Gold",
        "kills": 2000,
        "kd_ratio": 250,
        "timestamp": 9.5,
        "on": True,
    }
    expected = [
        {"player": '"d"'},
        {
            "player": "a",
            **unchanged_fields,
            "deaths": 0,
            "kit": {"x": [3]},
            "Kills": None,
        },
        {"player": "b", "tier": None, "timestamp": 10, "assists": 1, "kd_ratio": 1.5},
        {"player": "c", "timestamp": "100"},
    ]
    actual = [
        (json.loads(document), field_count)
        for _, document, field_count in sorted(to_tuples(job.result()))
    ]
    assert actual == [(document, len(document)) for document in expected]


def test_known_fields_are_merged_once_and_documents_use_one_shuffle(spark, tmp_path):
    job = RecordServer(spark, tmp_path)
    num_players = 200
    messages = [
        message(i, at(), player=str(i), tier="Gold", kills=6, deaths=3)
        for i in range(num_players)
    ]
    batch_df = create_dataframe(spark, "stat_messages", messages)
    run_batches(job, tmp_path, batch_df)
    assert (
        num_players
        <= count_rows_shuffled(spark, lambda: run_batches(job, tmp_path, batch_df))
        < 2 * num_players
    )
    assert get_physical_plan(job.result()).count("Exchange") == 1
    assert_same_rows(job.result().groupBy("field_count").count(), [(5, num_players)])


def test_upsert_deduplicates_fields_and_quarantines_invalid_messages(spark, tmp_path):
    # Synthetic messages: repeated keys, an empty player name and key, and three invalid messages.
    messages = [
        message(2, at(), player="a", kills=2, Kills=None, tier=None),
        message(1, at(), player="a", kills=9, Kills=9, tier="Gold"),
        message(3, at(), player="", **{"": 1}),
        message(4, at(), player=None, kills=1),
        message(5, at()),
        message(6, at()) | {"payload": None},
    ]
    expected = [
        ("a", '{"Kills":null,"kills":2.0,"player":"a","tier":null}', 4),
        ("", '{"":1,"player":""}', 2),
    ]
    job = RecordServer(spark, tmp_path)
    assert_same_rows(job.result(), [])
    for batch in (messages * 2, messages[1:], messages[3:]):
        run_batches(job, tmp_path, create_dataframe(spark, "stat_messages", batch))
        assert_same_rows(job.result(), expected)
    assert job.quarantine.read().count() == 3


def test_documents_contain_consumer_record_and_extra_fields(spark, awkward_dir):
    documents = {
        player: json.loads(text)
        for player, text, _ in to_tuples(
            topic.live_record_serving_job(spark, awkward_dir)
        )
    }
    for extra_field in run_sql(topic_sql.EXTRA_FIELDS_MERGE, awkward_dir).to_pylist():
        value = documents[extra_field["player"]].pop(extra_field["field_name"])
        assert json.dumps(value) == json.dumps(json.loads(extra_field["value_json"]))
    for record in run_sql(topic_sql.GUARDED_CONSUMER_JOB, awkward_dir).to_pylist():
        document = documents.pop(record["player"])
        for name, value in record.items():
            actual = document.pop(name, None)
            assert values_equal(
                float(actual) if isinstance(value, float) else actual, value
            )
        assert document.keys() <= {"timestamp"}
    assert not documents


def test_consumer_lists_newest_first_and_exports_full_records(spark, tmp_path):
    consumer = GuardedConsumer(spark, tmp_path)
    inf_timestamp_message = message(9, at(), player="e", timestamp=math.inf)
    run_batches(
        consumer,
        tmp_path,
        *(
            create_dataframe(spark, "stat_messages", rows)
            for rows in (FIRST_BATCH, [*SECOND_BATCH, inf_timestamp_message])
        )
    )
    expected = [
        (1, "b", 10.0),
        (2, "a", 9.5),
        (3, '"d"', None),
        (4, "c", None),
        (5, "e", None),
    ]
    assert (
        to_tuples(consumer.newest_first().select("place", "player", "sent_epoch"))
        == expected
    )

    non_null_upsert, null_tier_upsert, null_timestamp_upsert = consumer.upserts()
    records = {row.player: row for row in non_null_upsert.records.collect()}
    assert (records["a"].timestamp, records["a"].assists, records["c"].extras) == (
        9.5,
        None,
        {"timestamp": '"100"'},
    )
    assert records["a"].extras == {"kit": '{"x":[3]}', "on": "true", "Kills": "null"}
    assert_same_rows(null_tier_upsert.records, [("b", None)])
    assert_same_rows(null_timestamp_upsert.records, [("c", None), ("e", None)])
    writer_options = [
        upsert.writer_options("games", "players")
        for upsert in (non_null_upsert, null_tier_upsert, null_timestamp_upsert)
    ]
    assert [options["ignoreNullValues"] for options in writer_options] == [
        "true",
        "false",
        "false",
    ]
    assert {
        (options["operationType"], options["idFieldList"]) for options in writer_options
    } == {("update", "player")}
