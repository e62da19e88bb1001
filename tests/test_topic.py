import json

from cellmirror.plans import topic


def test_starting_offsets_follow_the_latest_commit(spark):
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 10, "2026-03-01 00:00:00"),
            ("g", "t", 0, 12, "2026-03-01 00:01:00"),
            ("g", "t", 1, 7, "2026-03-01 00:01:00"),
            ("g", "t", 1, 9, "2026-03-01 00:01:00"),
            ("other", "t", 2, 99, "2026-03-01 00:02:00"),
        ],
        "group_id string, topic string, kafka_partition int, committed_offset long, commit_ts string",
    ).selectExpr("group_id", "topic", "kafka_partition", "committed_offset", "CAST(commit_ts AS TIMESTAMP) AS commit_ts")
    assert json.loads(topic.starting_offsets_json(commits, "g")) == {"t": {"0": 12, "1": 9, "2": -1}}


def test_resume_reads_from_the_committed_offset(spark):
    messages = spark.createDataFrame(
        [("t", 0, o, None) for o in range(10, 15)] + [("t", 0, 12, None), ("t", 1, 3, None)],
        "topic string, kafka_partition int, kafka_offset long, value binary",
    )
    commits = spark.createDataFrame(
        [("g", "t", 0, 12)], "group_id string, topic string, kafka_partition int, committed_offset long"
    ).selectExpr("*", "current_timestamp() AS commit_ts")
    read = topic.resumed_messages(messages, commits, "g")
    assert sorted((r.kafka_partition, r.kafka_offset) for r in read.collect()) == [(0, 12), (0, 13), (0, 14)]


def test_quarantine_keeps_raw_bytes(spark, data_dir, tmp_path):
    from cellmirror.sources.landing import Landing

    messages = Landing(spark, str(data_dir / "sf0.01")).change_messages()
    good, bad = topic.decode_to_tables(messages, str(tmp_path / "decoded"), topic.quarantine_reason())
    rows = bad.collect()
    assert rows and all(r.reason in {"null_value", "undecodable", "missing_db", "missing_table", "missing_fields"} for r in rows)
    raw = {(r.kafka_partition, r.kafka_offset): r.value for r in messages.select("kafka_partition", "kafka_offset", "value").collect()}
    assert all(raw[(r.kafka_partition, r.kafka_offset)] == r.value for r in rows)
    distinct = messages.select("topic", "kafka_partition", "kafka_offset").distinct().count()
    assert good.count() + len(rows) == distinct


def test_new_commits_follow_the_written_messages(spark, tmp_path):
    messages = spark.createDataFrame(
        [("t", 0, o, b"") for o in range(10, 15)] + [("t", 1, 3, b"")],
        "topic string, kafka_partition int, kafka_offset long, value binary",
    )
    commits = spark.createDataFrame(
        [("g", "t", 0, 12)], "group_id string, topic string, kafka_partition int, committed_offset long"
    ).selectExpr("*", "TIMESTAMP '2026-03-01' AS commit_ts")
    assert topic.resume_group(messages, commits, "g", str(tmp_path / "group")).count() == 3
    new = spark.read.parquet(str(tmp_path / "group" / "commits"))
    assert [tuple(r)[:4] for r in new.collect()] == [("g", "t", 0, 15)]
    assert topic.resumed_messages(messages, commits.unionByName(new), "g").count() == 0


def test_lag_has_every_group_against_every_partition(spark):
    messages = spark.createDataFrame([("t", 0, 9), ("t", 1, 4)], "topic string, kafka_partition int, kafka_offset long")
    commits = spark.createDataFrame(
        [("g", "t", 0, 7), ("elsewhere", "u", 0, 1)], "group_id string, topic string, kafka_partition int, committed_offset long"
    ).selectExpr("*", "current_timestamp() AS commit_ts")
    assert {tuple(r) for r in topic.group_lag(messages, commits).collect()} == {
        ("g", 0, 7, 10, 3), ("g", 1, None, 5, None), ("elsewhere", 0, None, 10, None), ("elsewhere", 1, None, 5, None),
    }
