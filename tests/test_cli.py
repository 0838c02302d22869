"""End-to-end CLI tests, from export files to the dashboard."""

from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter

from boardflow.catalog import discover_jobs
from boardflow.cli import main
from boardflow.history.state import rebuild_full_rows
from boardflow.plans.streams import STREAMS
from boardflow.schemas import SEARCH
from boardflow.sinks.keyed_sink import KeyedSink
from boardflow.sources.dataset import read_table
from boardflow.sources.topics import TopicFolder
from tests.comparison import assert_same_rows, collect_column
from tests.samples import change, make_message, messages, postings, write_files


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def test_lists_all_jobs_with_descriptions_and_settings(run, capsys):
    run("jobs")
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == 2 * len(discover_jobs())
    assert "top_jobs_per_category [size=5]" in output_lines


def test_every_job_and_stream_is_documented():
    docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [
        name for name in (*discover_jobs(), *STREAMS) if f"`{name}`" not in docs
    ] == []


def test_saved_model_scores_without_retraining(spark, run, small_data, tmp_path):
    job_args = (
        "run",
        "pay_estimate_model",
        small_data,
        "--set",
        f"model_dir={tmp_path}/models",
    )
    with pytest.raises(FileNotFoundError):
        run(*job_args, "--set", "train=false")
    run(*job_args, "--output", tmp_path / "trained")
    run(*job_args, "--set", "train=false", "--output", tmp_path / "scored")
    assert len(list(tmp_path.glob("models/*"))) == 1
    assert_same_rows(
        *(spark.read.parquet(str(tmp_path / name)) for name in ("scored", "trained"))
    )


def test_tracking_flow_rerun_adds_only_new_rows(spark, run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"1.csv": f'"job_id,bid;;;"\n1,0.5\n1,0.5\n2,{"9" * 51}\n'}
    )
    run("flow", "tracking", input_dir, tmp_path / "flow")
    write_files(tmp_path / "in", {"2.csv": "bid,job_id\n,3\n"})
    run("flow", "tracking", input_dir, tmp_path / "flow", "--output", tmp_path / "rows")
    result_df = spark.read.parquet(str(tmp_path / "rows")).select(
        "file_id", "line_no", "job_id", "bid"
    )
    assert_same_rows(
        result_df, [(1, 2, "1", "0.5"), (1, 3, "1", "0.5"), (2, 2, "3", None)]
    )
    assert TopicFolder(spark, str(tmp_path / "flow" / "topics")).read().count() == 4


def test_copied_topics_can_be_audited(spark, run, tmp_path):
    topic = TopicFolder(spark, str(tmp_path / "topic"))
    for offset in (0, 5):
        topic.append(f"from-{offset}", messages(spark, [change("c", "1", 1)], offset))
        run(
            "copy-topics",
            tmp_path / "data",
            tmp_path / "checkpoint",
            "--topics",
            tmp_path / "topic",
        )
    assert_same_rows(
        read_table(spark, tmp_path / "data", "change_messages"), topic.read()
    )
    run("run", "topic_offset_gaps", tmp_path / "data", "--output", tmp_path / "gaps")
    assert collect_column(
        spark.read.parquet(str(tmp_path / "gaps")), "missing_count"
    ) == [4]


def test_merged_sink_can_be_exported_by_name(spark, run, tmp_path):
    rows = [change("c", "1", 1), change("c", "2", 2), change("d", "2", 3)]
    TopicFolder(spark, str(tmp_path / "topic")).append("all", messages(spark, rows))
    run("apply", "search", tmp_path / "topic", tmp_path / "sink")
    run("show", tmp_path / "sink", "search_sink", "--output", tmp_path / "export")
    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert_same_rows(
        exported_df.select("job_id", "is_deleted"), [("1", False), ("2", True)]
    )
    assert collect_column(
        KeyedSink(spark, str(tmp_path / "sink"), SEARCH).rows(), "job_id"
    ) == ["1"]
    run("dashboard", tmp_path / "sink", "--output", tmp_path / "counts")
    assert_same_rows(spark.read.parquet(str(tmp_path / "counts")), [(None, 1)])


def test_sent_messages_use_kafka_sink_schema(spark, run, tmp_path, monkeypatch):
    original_start = DataStreamWriter.start
    captured_options = {}

    def start_without_broker(writer, **options):
        captured_options.update(options)
        return original_start(writer, str(tmp_path / "sent"), "parquet")

    monkeypatch.setattr(DataStreamWriter, "start", start_without_broker)
    TopicFolder(spark, str(tmp_path / "topic")).append(
        "all", messages(spark, [make_message("v", msg_key=b"k")])
    )
    run("send", tmp_path / "topic", "broker.example:9092", tmp_path / "checkpoint")
    assert (captured_options["format"], captured_options["kafka.acks"]) == (
        "kafka",
        "all",
    )
    assert captured_options["kafka.bootstrap.servers"] == "broker.example:9092"
    sent_df = spark.read.parquet(str(tmp_path / "sent"))
    assert [row.asDict() for row in sent_df.collect()] == [
        {"topic": SEARCH.topic, "key": b"k", "value": b"v"}
    ]


def test_republishes_changes_and_replays_dead_letters(spark, run, tmp_path, capsys):
    malformed = make_message(
        change("c", "b", 2)["msg_value"].replace(b"job_id", b"JOB_ID")
    )
    TopicFolder(spark, str(tmp_path / "topic")).append(
        "all", messages(spark, [change("c", "a", 1), malformed])
    )
    run(
        "republish",
        tmp_path / "topic",
        tmp_path / "ordered",
        "--partitions",
        2,
        "--output",
        tmp_path / "records",
    )
    assert collect_column(spark.read.parquet(str(tmp_path / "records")), "row_key") == [
        "a"
    ]
    run("replay", tmp_path / "topic", tmp_path / "replayed")
    assert "mended=1, published=1, unusable=0" in capsys.readouterr().out
