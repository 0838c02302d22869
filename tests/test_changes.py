"""Tests for CDC message decoding against Python's JSON parser. The malformed values are synthetic."""

import json
import random

from boardflow.capture.dead_letters import dead_letters
from boardflow.operators.changes import changes, decode, deliveries, get_latest_changes
from boardflow.quality.topics import profile_image_fields
from boardflow.schemas import CAPTURED_TABLES, SEARCH, TRACKING
from boardflow.sources.dataset import read_table
from tests.comparison import assert_same_rows, collect_column, get_physical_plan
from tests.samples import change, make_message, messages

SOURCE_JSON = '"source":{"lsn":5,"ts_ms":1741564800000}'
VALID_ENVELOPE = (
    f'{{"payload":{{"op":"c",{SOURCE_JSON},"after":{{"job_id":"1","title":"a"}}}}}}'
)
EDGE_CASE_VALUES = [
    VALID_ENVELOPE,
    f" \n{VALID_ENVELOPE}\t",
    None,
    "",
    "null",
    "{}",
    "not json",
    f"[{VALID_ENVELOPE}]",
    VALID_ENVELOPE[:-1],
    VALID_ENVELOPE + "}",
    VALID_ENVELOPE + VALID_ENVELOPE,
    f"{VALID_ENVELOPE},{VALID_ENVELOPE}",
    f"{VALID_ENVELOPE}]}}",
    VALID_ENVELOPE.replace('"', "'"),
    VALID_ENVELOPE.encode().replace(b'"a"', b'"\xff"'),
    VALID_ENVELOPE.encode("utf-16"),
    VALID_ENVELOPE.replace('"a"', '"� 😀 \\u00e9\\n"'),
    VALID_ENVELOPE.replace('"a"', '"tab\there"'),
    VALID_ENVELOPE.replace('"a"', "NaN"),
    VALID_ENVELOPE.replace('"a"', '{"x": [1, true, null]}'),
    VALID_ENVELOPE.replace('"1"', '""'),
    VALID_ENVELOPE.replace('"1"', "17"),
    VALID_ENVELOPE.replace('"1"', "null"),
    VALID_ENVELOPE.replace("job_id", "JOB_ID"),
    VALID_ENVELOPE.replace('"title"', '"job_id"'),
    VALID_ENVELOPE.replace('"title":"a"', '"job_id":null'),
    VALID_ENVELOPE.replace('"c"', '"C"'),
    VALID_ENVELOPE.replace('"c"', '"d"'),
    VALID_ENVELOPE.replace('"c"', '"d"').replace("after", "before"),
    VALID_ENVELOPE.replace("payload", "Payload"),
    *(
        VALID_ENVELOPE.replace(":5,", f":{lsn},")
        for lsn in ('"5"', "5.0", "5e0", "-1", "0", "null", 2**63 - 1, 2**63, '""')
    ),
    VALID_ENVELOPE.replace("1741564800000", "174156480000"),
    *(
        VALID_ENVELOPE.replace(SOURCE_JSON, f'"source":{source}')
        for source in ("7", '""', "[]", "null")
    ),
    *(
        f'{{"payload":{payload}}}'
        for payload in ("7", '"text"', '""', "[]", "null", "{}")
    ),
    *(
        f'{{"payload":{{"op":"d","after":{after}}}}}'
        for after in ("null", "{}", '"{}"', '""', '[{"job_id":"1"}]')
    ),
    f'{{"payload":{{"op":"c",{SOURCE_JSON},"after":{{"job_id":"1"}},"after":"text"}}}}',
    f'{{"payload":{{"op":"c",{SOURCE_JSON},"after":"text","after":{{"job_id":"1"}}}}}}',
    f'{{"payload":{{"before":[{{"job_id":"9"}}],"op":"c",{SOURCE_JSON},"after":{{"job_id":"1"}}}}}}',
    f'{{"payload":{{"source":{{"lsn":{{"a":[1]}},"ts_ms":1}},"op":"c","after":{{"job_id":"1"}}}}}}',
    f'{VALID_ENVELOPE[:-1]},"payload":7}}',
]


def try_parse_json(value):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(value.decode(), parse_constant=reject_constant)
    except (AttributeError, ValueError):
        return None


def get_nested_field(document, *path):
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    return document


def as_text(value):
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def expected_decoding(value):
    payload = get_nested_field(try_parse_json(value), "payload")
    op = get_nested_field(payload, "op")
    lsn = get_nested_field(payload, "source", "lsn")
    commit_ms = get_nested_field(payload, "source", "ts_ms")
    is_valid_change = (
        op in ("r", "c", "u", "d")
        and type(lsn) is type(commit_ms) is int
        and 0 <= lsn < 2**63
        and 10**12 <= commit_ms < 10**13
    )
    row_key = (
        get_nested_field(payload, "before" if op == "d" else "after", "job_id")
        if is_valid_change
        else None
    )
    return tuple(
        map(
            as_text,
            (
                get_nested_field(payload, "after", "job_id"),
                get_nested_field(payload, "after", "title"),
                row_key,
            ),
        )
    )


def expected_rejection_reason(value):
    document = try_parse_json(value)
    payload = get_nested_field(document, "payload")
    after = get_nested_field(document, "payload", "after")
    reasons = {
        "null_value": value is None,
        "not_json": not isinstance(document, dict),
        "no_payload": not isinstance(payload, dict),
        "delete": after is None and get_nested_field(payload, "op") == "d",
        "no_image": not isinstance(after, dict),
        "no_key": get_nested_field(after, "job_id") is None,
    }
    return next((reason for reason, applies in reasons.items() if applies), None)


def make_edge_case_messages():
    rng = random.Random(3)
    positions = (rng.randrange(len(VALID_ENVELOPE)) for _ in range(1500))
    fuzzed = (
        VALID_ENVELOPE[:pos]
        + rng.choice(["", *'{}[]",: 1x\\'])
        + VALID_ENVELOPE[pos + rng.randint(0, 2) :]
        for pos in positions
    )
    return [make_message(value) for value in (*EDGE_CASE_VALUES, *fuzzed)]


def test_decoding_matches_strict_json_parser(spark):
    rows = make_edge_case_messages()
    decoded_df = decode(messages(spark, rows), [SEARCH], ["title"])
    expected = [
        (row["msg_value"], *expected_decoding(row["msg_value"])) for row in rows
    ]
    assert_same_rows(
        decoded_df.select("msg_value", "image_key", "image.title", "row_key"), expected
    )


def test_rejected_messages_are_dead_lettered_with_raw_bytes(spark):
    rows = make_edge_case_messages()
    reasons = [
        (row["msg_value"], expected_rejection_reason(row["msg_value"])) for row in rows
    ]
    dead_letters_df = dead_letters(messages(spark, rows)).select("msg_value", "reason")
    assert_same_rows(
        dead_letters_df, [(value, reason) for value, reason in reasons if reason]
    )


def test_image_field_profile_reports_json_types(spark):
    image = '{"job_id":"1","JOB_ID":"2","a":1.5,"b":true,"c":null,"d":{},"e":[],"f":"12","g":"x","g":1e400,"h":"{}"}'
    rows = [
        make_message(f'{{"payload":{{"after":{after}}}}}')
        for after in (image, json.dumps(image), image + "}")
    ]
    profile_df = profile_image_fields(messages(spark, rows))
    assert dict(profile_df.select("field_name", "json_type").collect()) == {
        **dict.fromkeys(["job_id", "JOB_ID", "f", "h"], "string"),
        **{
            "a": "number",
            "b": "boolean",
            "c": "null",
            "d": "object",
            "e": "array",
            "g": "number",
        },
    }
    assert collect_column(
        profile_df.filter("is_known OR messages <> 1"), "field_name"
    ) == ["job_id"]


def test_filters_on_decoded_columns_do_not_reparse_json(spark, small_data):
    df = read_table(spark, small_data, "change_messages")
    plan = get_physical_plan(
        changes(
            deliveries(df, [SEARCH], ["title"]).filter("image.title IS NOT NULL"), "op"
        )
    )
    assert plan.count("from_json(") == 1
    assert f"EqualTo(topic,{SEARCH.topic})" in plan and "msg_key" not in plan
    assert get_physical_plan(profile_image_fields(df)).count("transform_values(") == 1


def test_each_topic_has_its_own_key_column(spark):
    rows = [
        change("c", "1", 1),
        change("c", "e", 2, TRACKING, job_id="1"),
        {**change("c", "2", 3), "topic": "other"},
    ]
    assert collect_column(
        deliveries(messages(spark, rows), CAPTURED_TABLES), "row_key"
    ) == ["1", "e"]


def test_deduplication_keeps_first_delivery_and_orders_changes_by_lsn(spark):
    rows = [
        change("u", "1", 9, title="first"),
        change("u", "1", 9, title="again"),
        change("c", "1", 2, title="late"),
    ]
    deliveries_df = deliveries(messages(spark, rows), [SEARCH], ["title"])
    assert_same_rows(
        changes(deliveries_df, "image.title").select("lsn", "title"),
        [(9, "first"), (2, "late")],
    )
    assert collect_column(
        get_latest_changes(deliveries_df, "image.title"), "title"
    ) == ["first"]


def test_numbers_in_string_columns_decode_without_scientific_notation(spark):
    bids = [0.0005, 25000000.5, 1.5, "5.0E-4", None]
    df = messages(
        spark, [change("c", str(i), i, bid=bid) for i, bid in enumerate(bids)]
    )
    decoded = decode(df, [SEARCH], ["bid"]).orderBy("lsn").select("image.bid").collect()
    assert [row.bid for row in decoded] == [
        "0.0005",
        "25000000.5",
        "1.5",
        "5.0E-4",
        None,
    ]
