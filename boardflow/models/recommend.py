"""Recommend postings based on each visitor's category affinity and on global popularity.

The model assumes a visitor picks a category according to their click history, smoothed with the global distribution,
and then a posting by its popularity within that category. Within one category, and across all categories the visitor
never clicked, postings therefore rank by popularity alone. Only the top entries of a few ranked lists need to be
scored, which gives the exact top N without a cross join of visitors and postings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode, lit, to_json, when

from boardflow.functions.events import is_event_type, timed
from boardflow.functions.times import to_epoch_ms
from boardflow.operators.keyed import top_n_per_key
from boardflow.operators.skew import salted_join
from boardflow.operators.timeline import build_timeline, total
from boardflow.session import materialize, materialize_and_count
from boardflow.sources.dataset import read_tables

# Weight of the global popularity prior, as a pseudo-count of the visitor's own clicks.
SMOOTHING_CLICKS = 1.0

_OVERALL = "overall"
_RANKS_PER_ROW = 1000


def recommend(events: DataFrame, postings: DataFrame, size: int) -> DataFrame:
    """Return the top `size` postings for each visitor who clicked, as (uid, place, job_id).

    Candidates are postings that other visitors have clicked and this visitor has not.
    """
    clicks = events.filter(is_event_type("click")).select("uid", "job_id").dropna()
    categories = postings.select(
        "job_id", to_json(array("minor_category")).alias("category")
    )
    clicked, click_count = materialize_and_count(
        salted_join(clicks.distinct(), categories, ["job_id"])
    )
    list_clicks = clicked.withColumn("list", explode(array("category", lit(_OVERALL))))

    affinities = list_clicks.groupBy("uid", "list").agg(count("*").alias("clicks"))
    weight = when(col("list") == _OVERALL, SMOOTHING_CLICKS).otherwise(col("clicks"))
    candidate_ranks = _explode_ranks(
        affinities.withColumns({"weight": weight, "depth": col("clicks") + size})
    )
    candidates = salted_join(
        candidate_ranks, _rank_by_popularity(list_clicks), ["list", "rank"]
    )

    # Candidates from a category list also need the global popularity term added to their score.
    score = col("weight") * col("share") + when(col("list") == _OVERALL, 0).otherwise(
        SMOOTHING_CLICKS * col("visitors") / max(click_count, 1)
    )
    scored = candidates.groupBy("uid", "job_id").agg(F.max(score).alias("score"))
    unclicked = scored.join(clicked, ["uid", "job_id"], "left_anti")
    return top_n_per_key(unclicked, ["uid"], [desc("score"), "job_id"], size).select(
        "uid", "place", "job_id"
    )


def _rank_by_popularity(list_clicks: DataFrame) -> DataFrame:
    """Return each list's postings with their `visitors` count, popularity `rank` and `share` of the list's clicks."""
    counts = list_clicks.groupBy("list", "job_id").agg(count("*").alias("visitors"))
    popularity, timeline = build_timeline(
        counts.withColumn("order", -col("visitors")), ["list"], ["order", "job_id"]
    )
    ranked = timeline.before(
        popularity, ahead=total(lit(1)), clicks_ahead=total(col("visitors"))
    )
    ranked = timeline.after(ranked, clicks_behind=total(col("visitors")))
    share_expr = "visitors / (clicks_ahead + visitors + clicks_behind) AS share"
    return materialize(
        ranked.selectExpr("list", "ahead + 1 AS rank", "job_id", "visitors", share_expr)
    )


def _explode_ranks(affinities: DataFrame) -> DataFrame:
    """Explode each row into ranks 1 to `depth`. Ranges are chunked and repartitioned to avoid skew from crawlers."""
    chunks = affinities.selectExpr(
        "*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW})) AS first_rank"
    )
    rank_expr = f"explode(sequence(first_rank, least(first_rank + {_RANKS_PER_ROW - 1}, depth))) AS rank"
    return chunks.repartition("uid", "list", "first_rank").selectExpr(
        "uid", "list", "weight", rank_expr
    )


def job_recommendations(
    spark: SparkSession, data_dir: str, before: date = date(2025, 3, 24), size: int = 10
) -> DataFrame:
    """Recommend postings to each visitor based on all clicks before the given date."""
    events, postings = read_tables(
        spark, data_dir, "tracking_events", "search_by_jobid"
    )
    return recommend(
        timed(events).filter(col("event_ms") < to_epoch_ms(before)), postings, size
    )
