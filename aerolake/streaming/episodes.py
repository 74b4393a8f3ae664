"""A watch for high ozone: the list of episodes is kept current while saved pages land.

An episode is an unbroken run of hours at which any station is above a level. Two
tables carry the watch. `high_hours` has the peak and the first news of every high hour and
station; `episodes` is made from it. Both take the maximum or minimum of what
pages say, so pages that come again, late or in another order change nothing, and a
batch that was stopped can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions import cells as C
from aerolake.operators.ozone import OZONE
from aerolake.session import run_folder, table_path
from aerolake.sources import pages as PG
from aerolake.sources import tables as TB
from aerolake.sources.store import VersionedTable
from aerolake.streaming.pages_stream import stream_pages

#: Ozone in parts per billion above which an hour is high.
LEVEL = 150.0

HIGH_HOURS = T.StructType([T.StructField("fecha", T.TimestampNTZType()), T.StructField("id_est", T.StringType()),
                           T.StructField("peak", T.FloatType()), T.StructField("known_at", T.TimestampNTZType())])
EPISODES = T.StructType([T.StructField("episode_start", T.TimestampNTZType()), T.StructField("episode_end", T.TimestampNTZType()),
                         T.StructField("hours", T.LongType()), T.StructField("n_stations", T.LongType()), T.StructField("peak_val", T.FloatType()),
                         T.StructField("peak_id_est", T.StringType()), T.StructField("known_at", T.TimestampNTZType())])


def high_hours(pages: DataFrame, stations: DataFrame, level: float = LEVEL) -> DataFrame:
    """Peak and earliest fetch of every hour and station above the level."""
    ozone = pages.select("*", *PG.key_columns(F.col("url"))).where(F.col("variable") == OZONE).select(*pages.columns)
    high = PG.page_cells(ozone, stations).where((F.col("outcome") == C.OK) & (F.col("val") > level))
    return high.groupBy("fecha", "id_est").agg(F.max("val").alias("peak"), F.min("fetched_at").alias("known_at"))


def merged(high: DataFrame) -> DataFrame:
    return high.groupBy("fecha", "id_est").agg(F.max("peak").alias("peak"), F.min("known_at").alias("known_at"))


def episodes(high: DataFrame) -> DataFrame:
    """Episodes of the whole network from its high hours.

    Hours are put in order in one window. It sees each hour of the calendar once
    at most (under 10,000 a year), however many pages and stations there are.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    in_order = Window.orderBy("fecha")
    first = F.when(F.coalesce(F.lag("fecha").over(in_order) != F.col("fecha") - hour, F.lit(True)), F.col("fecha"))
    hours = high.select("fecha").distinct().withColumn("first", first)
    hours = hours.select("fecha", F.last("first", ignorenulls=True).over(in_order).alias("episode_start"))
    top = F.min(F.struct((-F.col("peak")).alias("below"), "id_est"))  # of equal peaks, the lowest code
    found = high.join(hours, "fecha").groupBy("episode_start").agg(
        F.max("fecha").alias("episode_end"), F.count_distinct("id_est").alias("n_stations"), top.alias("top"), F.min("known_at").alias("known_at"))
    return found.select("episode_start", "episode_end", (F.timestamp_diff("HOUR", "episode_start", "episode_end") + 1).alias("hours"), "n_stations",
                        (-F.col("top.below")).alias("peak_val"), F.col("top.id_est").alias("peak_id_est"), "known_at")


class EpisodeWatch:
    """foreachBatch handler: bring both tables up to date with one micro-batch of pages."""

    def __init__(self, spark: SparkSession, root: str, stations: DataFrame, level: float = LEVEL):
        self.stations = stations
        self.level = level
        self.high = VersionedTable(spark, f"{root}/high_hours", HIGH_HOURS)
        self.episodes = VersionedTable(spark, f"{root}/episodes", EPISODES)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        news = high_hours(batch, self.stations, self.level).persist()
        try:
            if not news.isEmpty():
                self.episodes.replace(episodes(self.high.replace(merged(self.high.read().unionByName(news)))))
        finally:
            news.unpersist()


def watch_episodes(spark: SparkSession, folder: str, root: str | None = None, level: float = LEVEL,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read all pages that have landed since the last run with the same `root`; returns the stored episodes."""
    root = root or run_folder(spark, "ozone_episode_stream")
    watch = EpisodeWatch(spark, root, TB.stations(spark, folder), level)
    stream_pages(spark, table_path(folder, "hourly_pages"), watch, root, max_files_per_trigger)
    return watch.episodes.read()
