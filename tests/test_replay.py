"""Test dead-letter repair and replay. The malformed messages are synthetic."""

import json

import pytest

from boardflow.capture.replay import dead_letter_replay, replay_dead_letters
from boardflow.operators.sql import CHANGES_CTE
from boardflow.schemas import SEARCH, TRACKING
from boardflow.sources.topics import TopicFolder
from tests.comparison import assert_same_rows, collect_column, fetch_sql_rows
from tests.samples import START_MS, change, make_message, messages


@pytest.fixture
def replayed(spark, tmp_path):
    return TopicFolder(spark, str(tmp_path / "replayed"))


def payload(after, lsn=1, op="c", **extra_fields):
    return {
        "after": after,
        "op": op,
        "source": {"lsn": lsn, "ts_ms": START_MS},
        **extra_fields,
    }


def make_unwrapped_message(after, table=SEARCH, **payload_kwargs):
    return make_message(json.dumps(payload(after, **payload_kwargs)), table)


def make_wrapped_message(after, table=SEARCH, **payload_kwargs):
    return make_message(
        json.dumps({"payload": payload(after, **payload_kwargs)}), table
    )


def expected_repair(value, key_column):
    """Return (repairs, repaired value) if repairs produce a valid change event with a key, otherwise None."""
    repairs = []
    if "payload" not in value:
        value, repairs = {"payload": value}, ["wrap"]
    body = value["payload"]
    match body:
        case {"after": [dict(single_image)]}:
            body["after"] = single_image
            repairs.append("unlist")
    match body:
        case {"after": dict(image)} if key_column not in image:
            names = [
                name for name in image if name.isascii() and name.lower() == key_column
            ]
            if len(names) == 1:
                image[key_column] = image.pop(names[0])
                repairs.append("recase")
    match body:
        case {
            "op": "r" | "c" | "u" | "d" as op,
            "source": {"lsn": int(lsn), "ts_ms": int(commit_ms)},
        } if repairs:
            row = body.get("before" if op == "d" else "after")
            if (
                lsn >= 0
                and 10**12 <= commit_ms < 10**13
                and isinstance(row, dict)
                and row.get(key_column) is not None
            ):
                return ",".join(repairs), value
    return None


def test_repairs_match_reference_implementation(spark, medium_data):
    dead_letter_sql = f"""WITH {CHANGES_CTE}
        SELECT topic, partition_no, msg_offset, text, key_column
        FROM messages ANTI JOIN deliveries USING (topic, partition_no, msg_offset) WHERE json_type(doc) = 'OBJECT'"""
    expected = {
        row[:3]: expected_repair(json.loads(row[3]), row[4])
        for row in fetch_sql_rows(medium_data, dead_letter_sql)
    }
    delivered = set(
        fetch_sql_rows(
            medium_data, f"WITH {CHANGES_CTE} SELECT topic, row_key, lsn FROM changes"
        )
    )
    rows = dead_letter_replay(spark, medium_data).collect()
    actual = {row[:3]: (row.repairs, json.loads(row.msg_value)) for row in rows}
    assert len(rows) == len(actual) > 0
    assert actual == {
        message_id: repaired for message_id, repaired in expected.items() if repaired
    }
    assert all(
        row.was_lost == ((row.topic, row.row_key, row.lsn) not in delivered)
        for row in rows
    )


def test_repairs_apply_only_to_eligible_messages(spark, replayed):
    repairable = [
        make_unwrapped_message({"job_id": "a"}),
        make_wrapped_message([{"job_id": ""}]),
        make_wrapped_message({"UUID": 7}, TRACKING),
        make_unwrapped_message([{"Job_Id": "b"}]),
        make_unwrapped_message(None, op="d", before={"job_id": "a "}),
    ]
    unrepairable = [
        make_wrapped_message([{"job_id": "x"}, {"job_id": "y"}]),
        make_wrapped_message([[{"job_id": "x"}]]),
        make_wrapped_message('[{"job_id": "x"}]'),
        make_wrapped_message([]),
        make_wrapped_message({"JOB_ID": "x", "Job_id": "y"}),
        make_wrapped_message({"job_id": None, "JOB_ID": "x"}),
        make_wrapped_message({"job_İd": "x"}),
        make_wrapped_message(None, op="d", before={"JOB_ID": "x"}),
        make_unwrapped_message({"job_id": "x"}, payload=None),
        make_unwrapped_message({"job_id": "x"}, lsn=5.0),
        make_message(
            make_unwrapped_message({"job_id": "x"})["msg_value"] + b" and more"
        ),
        make_message(
            b"[" + make_unwrapped_message({"job_id": "x"})["msg_value"] + b"]"
        ),
        make_message(b"\xff{}"),
        make_message("{}"),
        make_message(None),
    ]
    input_df = messages(
        spark,
        [
            *repairable,
            *unrepairable,
            change("c", "a", 1),
            make_unwrapped_message({"job_id": "x"}) | {"topic": "other"},
        ],
    )
    report = replay_dead_letters(input_df.union(input_df), replayed)
    assert (report.mended, report.published, report.unusable, report.tombstones) == (
        5,
        5,
        len(unrepairable),
        1,
    )
    assert_same_rows(
        report.messages.select("msg_offset", "repairs", "row_key", "op", "was_lost"),
        [
            (0, "wrap", "a", "c", False),
            (1, "unlist", "", "c", True),
            (2, "recase", "7", "c", True),
            (3, "wrap,unlist,recase", "b", "c", True),
            (4, "wrap", "a ", "d", True),
        ],
    )


def test_repair_preserves_other_fields_and_numeric_literals(spark, replayed):
    numbers = f"[5.0, 1.50, -0, 1e400, 2E-3, {'9' * 60}]"
    text = json.dumps('é "7" \\ $1 \n 😀 ' * 20_000)
    extra_fields = f'"n": {numbers}, "text": {text}, "none": null, "deep": {{"after": [{{"JOB_ID": true}}], "": {{}}}}'
    source = f'"op": "u", "source": {{"lsn": 1, "ts_ms": {START_MS}}}'

    def make_envelope(after):
        return f'{{"schema": [1.0], "payload": {{"after": "replaced", {source}, "before": null, "after": {after}}}}}'

    def parse_with_raw_numbers(value):
        return json.loads(value, parse_int=str.encode, parse_float=str.encode)

    replay_dead_letters(
        messages(
            spark, [make_message(make_envelope(f'[{{"JOB_ID": "a", {extra_fields}}}]'))]
        ),
        replayed,
    )
    (value,) = collect_column(replayed.read(), "msg_value")
    assert parse_with_raw_numbers(value) == parse_with_raw_numbers(
        make_envelope(f'{{"job_id": "a", {extra_fields}}}')
    )
