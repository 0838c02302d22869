"""Registry of streaming jobs by name, each configured with a storage path for its tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from boardflow.schemas import SEARCH, TRACKING, CapturedTable
from boardflow.sinks.database import Database
from boardflow.sinks.database_sink import open_sink
from boardflow.sinks.keyed_sink import KeyedSink
from boardflow.sinks.store import Store
from boardflow.sources.topics import TopicFolder
from boardflow.streaming.alerts import BudgetAlerts, LateEvents
from boardflow.streaming.dedup import Republish
from boardflow.streaming.events import ClickConversions, EnrichEvents
from boardflow.streaming.job import StreamJob
from boardflow.streaming.ledger import CatchUp, TrackingHistory
from boardflow.streaming.postings import CategoryCounts, SinkMirror
from boardflow.streaming.sinks import AppendToSink
from boardflow.streaming.windows import CampaignWindows, TrendingJobs, VisitorSessions


@dataclass(frozen=True)
class StreamSetup:
    """Configuration for one stream: its table storage path, postings snapshot path and sink database."""

    spark: SparkSession
    path: str
    postings_path: str | None = None
    database: Database | None = None

    def store(self) -> Store:
        return Store(self.spark, self.path)

    def sink(self, table: CapturedTable) -> KeyedSink:
        return open_sink(self.spark, self.path, table, self.database)

    def output_topic(self) -> TopicFolder:
        return TopicFolder(self.spark, f"{self.path}/topic")

    def postings(self) -> DataFrame:
        if not self.postings_path:
            raise ValueError(f"the stream at {self.path} needs a dump of the postings")
        return self.spark.read.schema(SEARCH.source_schema).parquet(self.postings_path)


STREAMS: dict[str, Callable[[StreamSetup], StreamJob]] = {
    "search_sink": lambda setup: AppendToSink(setup.sink(SEARCH)),
    "tracking_sink": lambda setup: AppendToSink(setup.sink(TRACKING)),
    "search_mirror": lambda setup: SinkMirror(setup.sink(SEARCH)),
    "tracking_mirror": lambda setup: SinkMirror(setup.sink(TRACKING)),
    "tracking_history": lambda setup: TrackingHistory(setup.store()),
    "catch_up": lambda setup: CatchUp(setup.store()),
    "republish": lambda setup: Republish(setup.store(), setup.output_topic()),
    "category_counts": lambda setup: CategoryCounts(setup.store()),
    "enriched_events": lambda setup: EnrichEvents(setup.store(), setup.postings()),
    "campaign_windows": lambda setup: CampaignWindows(setup.store()),
    "trending_jobs": lambda setup: TrendingJobs(setup.store()),
    "visitor_sessions": lambda setup: VisitorSessions(setup.store()),
    "click_conversions": lambda setup: ClickConversions(setup.store()),
    "budget_alerts": lambda setup: BudgetAlerts(setup.store(), setup.postings()),
    "late_events": lambda setup: LateEvents(setup.store()),
}
