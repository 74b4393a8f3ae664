"""Episodes of high ozone against plain Python, and a stream in parts against one pass."""

import random
from datetime import datetime, timedelta

import pytest

from aerolake.sources import tables as TB
from aerolake.sources.store import VersionedTable
from aerolake.streaming import episodes

START = datetime(2020, 2, 28, 20)


def plain(rows):
    """Episodes of (hour, station, peak, known) rows, hour by hour."""
    found = []
    for h in sorted({r[0] for r in rows}):
        if not found or found[-1][-1] != h - 1:
            found.append([])
        found[-1].append(h)
    out = []
    for hours in found:
        here = [r for r in rows if r[0] in hours]
        peak = min((-r[2], r[1]) for r in here)
        out.append((START + timedelta(hours=hours[0]), START + timedelta(hours=hours[-1]), len(hours), len({r[1] for r in here}), -peak[0], peak[1], min(r[3] for r in here)))
    return out


def test_episodes_are_unbroken_runs(spark):
    rng = random.Random(2)
    rows = [(h, s, float(rng.randint(151, 155)), START + timedelta(hours=h + rng.randint(1, 99))) for h in range(90) for s in ("A", "B", "a") if rng.random() < 0.25]
    high = spark.createDataFrame([(START + timedelta(hours=h), s, p, k) for h, s, p, k in rows], episodes.HIGH_HOURS)
    got = sorted(map(tuple, episodes.episodes(high).collect()))
    assert len(got) > 5 and got == plain(rows)
    assert episodes.episodes(high.limit(0)).count() == 0


@pytest.fixture(scope="module")
def landed(spark, odd, tmp_path_factory):
    """The odd pages as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("landed"))
    TB.stations(spark, odd).write.parquet(f"{folder}/stations.parquet")
    TB.hourly_pages(spark, odd).repartition(3, "page_id").write.parquet(f"{folder}/hourly_pages.parquet")
    return folder


def test_batches_and_a_stop_change_nothing(spark, landed, scratch, monkeypatch):
    level = 40.0  # low enough for many episodes in few pages
    whole = episodes.episodes(episodes.high_hours(TB.hourly_pages(spark, landed), TB.stations(spark, landed), level))
    expected = sorted(map(tuple, whole.collect()))
    assert len(expected) > 3
    replace, calls = VersionedTable.replace, []

    def stopping(self, df):
        calls.append(self.root)
        if len(calls) == 4:  # the second batch has written its high hours, not its episodes
            raise RuntimeError("stopped for the test")
        return replace(self, df)

    monkeypatch.setattr(VersionedTable, "replace", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        episodes.watch_episodes(spark, landed, scratch, level, max_files_per_trigger=1)
    monkeypatch.undo()
    for _ in range(2):
        assert sorted(map(tuple, episodes.watch_episodes(spark, landed, scratch, level, max_files_per_trigger=1).collect())) == expected
