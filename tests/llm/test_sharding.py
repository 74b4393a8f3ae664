import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import sharding


@pytest.mark.parametrize("bits,dimensions", [(1, 2), (3, 2), (2, 3), (2, 4)])
def test_curve_visits_every_cell_by_single_steps(bits, dimensions):
    cells = np.array(list(itertools.product(range(2 ** bits), repeat=dimensions)))
    index = sharding.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


@pytest.fixture()
def facts(spark):
    # A third of all rows share lang, source and length; the columns shard and index clash with those of the result.
    def make(n):
        rows = [(i, "en", "hot", 5, "x", "x") if i % 3 == 0 else (i, None if i % 41 == 0 else f"l{i % 7}", f"s{i % 23}", None if i % 29 == 0 else i * 7919 % 1000, "x", "x") for i in range(n)]
        return spark.createDataFrame(rows, "doc_id long, lang string, source string, n_chars long, shard string, index string")
    return make


@pytest.mark.parametrize("n", [0, 5, 16, 2000])
def test_shards_are_even_and_slots_have_no_gaps(facts, n):
    rows = facts(n)
    got = sharding.assign_shards(rows.unionByName(rows.where("doc_id = 4")), ["lang", "source", "n_chars"], 16).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(n), *([4] if n > 4 else [])])
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(16)}
    assert all(v == list(range(len(v))) for v in slots.values()) and sum(map(len, slots.values())) == len(got)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_cells_hold_equal_shares(facts):
    bounds = sharding.cell_bounds(facts(3000).where("source <> 'hot'"), "n_chars", 2)
    assert len(bounds) == 3 and all(abs(b - e) < 25 for b, e in zip(bounds, (250, 500, 750), strict=True))
    assert len(sharding.cell_bounds(facts(300), "lang", 4)) <= 7


def test_a_filter_on_any_column_skips_most_files(facts, tmp_path):
    written = sharding.write_shards(facts(6000).where("source <> 'hot'"), ["lang", "source", "n_chars"], 64, str(tmp_path / "shards"), bits=3)
    assert written.count() == 4000
    ranges = written.groupBy("shard").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in ("lang", "source", "n_chars") for f in (F.min, F.max)]).collect()
    for column, value in (("lang", "l3"), ("source", "s15"), ("n_chars", 500)):
        assert sum(r[f"min_{column}"] <= value <= r[f"max_{column}"] for r in ranges) <= 32
