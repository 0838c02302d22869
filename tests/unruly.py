"""Generate a small synthetic dataset of edge cases permitted by the table schemas.

One posting, visitor, campaign and partition each account for about a third of the rows. Timestamps tie, fall on
window boundaries and arrive out of order. Keys can be null, empty or padded, and redeliveries arrive late with
payloads that conflict with the original.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from boardflow.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from boardflow.operators.changes import UNAVAILABLE_VALUE
from boardflow.schemas import SEARCH, TRACKING
from tests.samples import (
    START,
    START_MS,
    change,
    events,
    create_df,
    make_message,
    messages,
    postings,
    write_dataset,
)

JOB_IDS = ["1", "1 ", "1.0", "", "é", "😀", "￮", "k" * 51, *map(str, range(2, 16))]
PAY_VALUES = [
    None,
    "",
    "900",
    "1000.5",
    "0",
    "-0",
    "-5",
    " 950 ",
    "1e3",
    "1e50",
    "NaN",
    "1,000",
    "12f",
]
EVENT_TYPES = [
    "view",
    "view",
    "click",
    "click",
    "click",
    "conversion",
    "qualified",
    "unqualified",
    "Click",
    None,
]
BOUNDARY_INTERVALS_MS = [
    0,
    1,
    10_000,
    10_001,
    10 * MINUTE_MS,
    15 * MINUTE_MS - 1,
    30 * MINUTE_MS,
    HOUR_MS,
    HOUR_MS + 1,
]


class EdgeCaseGenerator(random.Random):
    def skewed(self, *values: object) -> object:
        """Return the first value with probability 1/3, otherwise sample uniformly from the rest."""
        return values[0] if self.random() < 1 / 3 else self.choice(values[1:])

    def moment_ms(self) -> int:
        return (
            START_MS
            + self.skewed(14, -9, 0, 7, 12, 13, 15, 21, 30) * DAY_MS
            + self.skewed(*BOUNDARY_INTERVALS_MS)
        )

    def posting(self) -> dict:
        return {
            "title": self.skewed("Cook", "Cook ", None, "😀" * 255, "t" * 256),
            "company_name": self.choice(["Acme", "acme", None]),
            "state": self.choice(["North", None]),
            "major_category": self.choice(["Food", None]),
            "minor_category": self.skewed("Kitchen", "kitchen", "", None),
            "description": self.choice(['line\n"quoted"', None, UNAVAILABLE_VALUE]),
            "status": self.choice(["active", "active", "paused"]),
            "pay_from": self.choice(PAY_VALUES),
            "pay_to": self.choice(PAY_VALUES),
            "bid": self.choice(["1", "1.0", None]),
            "campaign_id": self.skewed("c", "d", "", None),
            "campaign_budget": self.choice(["0", "2.5", "5", "lots", None]),
        }

    def page_event(self) -> dict:
        return {
            "custom_track": self.choice(EVENT_TYPES),
            "ts": (
                str(self.moment_ms())
                if self.random() < 0.9
                else self.choice([None, "soon", "174156480000"])
            ),
            "uid": self.skewed("crawler", "a", "b", "", None),
            "job_id": self.skewed(*JOB_IDS[:7], "gone", None),
            "campaign_id": self.skewed("c", "d", "", "unknown", None),
            "publisher_id": self.skewed("p", "q", "", None),
            "bid": self.skewed("0.5", "0.1", "0.0001", "2", "0,5", None, "9" * 51),
            "ed": json.dumps({"account": self.choice(["x", "y", "", 7, None])}),
            "updated_at": self.choice(
                [None, "2025-03-10T00:00:00", "2025-03-11T00:00:00"]
            ),
        }

    def delivery(self, is_posting: bool, key: str, lsn: int) -> dict:
        if is_posting:
            return change(
                self.choice("ccuuudr"),
                key,
                lsn,
                SEARCH,
                self.moment_ms(),
                **self.posting(),
            )
        return change(
            self.choice("ccccccrud"),
            key,
            lsn,
            TRACKING,
            self.moment_ms(),
            **self.page_event(),
        )

    def feed(self) -> list[dict]:
        changes = [
            (True, self.skewed(*JOB_IDS), self.randrange(150)) for _ in range(250)
        ]
        changes += [
            (False, f"e{self.randrange(300, 900)}", self.randrange(150))
            for _ in range(600)
        ]
        rows = [
            self.delivery(*change_args)
            for change_args in changes + self.sample(changes, 200)
        ]
        rows += [
            make_message(value, table)
            for value in (None, "", "{}", b"\xff", "[1]")
            for table in (SEARCH, TRACKING)
        ]
        self.shuffle(rows)
        offsets = dict.fromkeys(range(4), 0)
        for i, row in enumerate(rows):
            partition = self.skewed(*offsets)
            offsets[partition] += self.choice([1, 1, 1, 3])
            timestamp = START + timedelta(minutes=i // 5 * 17, microseconds=999)
            row.update(
                partition_no=partition,
                msg_offset=offsets[partition],
                msg_time=timestamp,
            )
        return rows + self.choices(rows, k=400)


def write_edge_case_dataset(spark: SparkSession, output_dir: Path) -> str:
    generator = EdgeCaseGenerator(11)
    current = [{"job_id": job_id, **generator.posting()} for job_id in JOB_IDS[:-2]]
    prior = current[::2] + [
        {"job_id": job_id, **generator.posting()} for job_id in JOB_IDS[5::4]
    ]
    page_events = [generator.page_event() for _ in range(500)]
    page_events += [
        {
            **page_events[0],
            "custom_track": "click",
            "uid": "crawler",
            "ts": str(START_MS),
        }
    ] * 200
    sink_events = [
        {
            **(row if i % 9 else generator.page_event()),
            "uuid": f"e{i}",
            "updated_at": START,
        }
        for i, row in enumerate(page_events[:400])
    ]
    sink_postings = [
        {
            **row,
            "pay_from": generator.choice([None, 900.0, float("nan")]),
            "pay_to": None,
        }
        for row in prior
    ]
    return write_dataset(
        output_dir,
        search_by_jobid=postings(spark, current),
        search_by_jobid_prior=postings(spark, prior),
        search_sink=create_df(spark, SEARCH.sink_schema, sink_postings),
        tracking_events=events(spark, page_events),
        tracking_sink=create_df(
            spark, TRACKING.sink_schema, [*sink_events, {"uuid": ""}]
        ),
        change_messages=messages(spark, generator.feed()),
    )
