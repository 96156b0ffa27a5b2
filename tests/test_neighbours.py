"""Positions and neighbours within a key against a plain per-key scan."""

import random

import pytest

from hirestack.operators.neighbours import with_neighbours


@pytest.mark.parametrize("max_key_rows", [0, 10_000])   # range-split pieces, plain window
def test_neighbours_equal_a_per_key_scan(spark, max_key_rows):
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        # key 1 holds about a third of the rows, so its run spans several range partitions
        k = 1 if rnd.random() < 0.35 else rnd.randint(2, 40)
        v = None if rnd.random() < 0.1 else rnd.choice(["a", "b", "c"])
        rows.append((k, rnd.randint(0, 50), i, v))
    rows.append((None, 3, 10_000, "z"))   # a NULL key is a key of its own
    df = spark.createDataFrame(rows, "k int, t int, id int, v string")
    got = {r.id: (r.seq, r.prev_v, r.next_t) for r in
           with_neighbours(df, "k", ["t", "id"], prev=["v"], nxt=["t"], partitions=6,
                           max_key_rows=max_key_rows).collect()}
    want = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for run in by_key.values():
        run.sort(key=lambda r: (r[1], r[2]))
        for pos, r in enumerate(run):
            want[r[2]] = (pos + 1, run[pos - 1][3] if pos else None, run[pos + 1][1] if pos + 1 < len(run) else None)
    assert got == want
