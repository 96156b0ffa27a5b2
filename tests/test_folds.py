"""Closed forms of the order-dependent folds equal a plain sequential fold on random sequences."""

import datetime as dt
import random

import pytest
from decimal import Decimal

from hirestack.operators.ledger import final_stock, running_stock
from hirestack.operators.status_fold import final_status

TYPES = ["stock_in", "stock_out", "write_off", "adjustment", "Stock_In", "transfer"]


def _fold_stock(moves, opening):
    out, stock = {}, {}
    for m in sorted(moves, key=lambda r: (r[1], r[2], r[0])):
        mid, item, at, typ, q = m
        s = stock.get(item, opening.get(item, Decimal(0)))
        if typ == "stock_in":
            s = s + q
        elif typ in ("stock_out", "write_off"):
            s = max(Decimal(0), s - q)
        elif typ == "adjustment":
            s = max(Decimal(0), s + q)
        stock[item] = s
        out[mid] = s
    return out, stock


def _random_moves(rnd, n, items):
    base = dt.datetime(2024, 3, 1, 22, 0)
    moves = []
    for mid in range(1, n + 1):
        at = base + dt.timedelta(minutes=rnd.choice([0, 30, 60, 120, 600, 1440, 2000]) * rnd.randint(0, 3))
        q = Decimal(rnd.randint(-300, 900)) / 100
        moves.append((mid, rnd.choice(items), at, rnd.choice(TYPES), q))
    rnd.shuffle(moves)
    return moves


@pytest.mark.parametrize("split", [False, True])   # day chunks, range-partition chunks
def test_running_and_final_stock_match_fold(spark, split):
    rnd = random.Random(11)
    items = [1, 2, 3, 4]
    for trial in range(3):
        moves = _random_moves(rnd, 400, items)
        opening = {1: Decimal("5.00"), 3: Decimal("-2.50")} if trial else {}
        df = spark.createDataFrame(moves, "movement_id long, item_id long, created_at timestamp, "
                                          "movement_type string, quantity decimal(12,2)")
        op = spark.createDataFrame(list(opening.items()), "item_id long, opening decimal(12,2)") if opening else None
        want_run, want_final = _fold_stock([(m, i, a, t, q) for m, i, a, t, q in moves], opening)
        got_run = {r.movement_id: r.stock_after for r in running_stock(df, op, split).collect()}
        assert got_run == want_run
        got_final = {r.item_id: r.final_stock for r in final_stock(df, op, split).collect()}
        assert got_final == {i: s for i, s in want_final.items()}


def _fold_status(initial, events):
    state = dict(initial)
    for eq, key, kind in sorted(events, key=lambda e: e[1]):
        s = state[eq]
        if kind == "U":
            state[eq] = "in_use"
        elif kind == "F" and s == "in_use":
            state[eq] = "available"
        elif kind == "R" and s == "available":
            state[eq] = "reserved"
    return state


def test_equipment_status_matches_fold(spark):
    rnd = random.Random(5)
    statuses = ["available", "reserved", "in_use", "in_maintenance", "retired", "Available"]
    for _ in range(3):
        initial = {eq: rnd.choice(statuses) for eq in range(1, 41)}
        events = []
        base = dt.datetime(2024, 1, 1)
        for cid in range(1, 301):
            eq = rnd.randint(1, 40)
            key = (base + dt.timedelta(hours=rnd.randint(0, 50)), cid)
            events.append((eq, key, rnd.choice("UFRR")))
        items = spark.createDataFrame(list(initial.items()), "equipment_id long, stored_status string")
        ev = spark.createDataFrame([(eq, k, kind) for eq, k, kind in events],
                                   "equipment_id long, key struct<changed_at: timestamp, change_id: long>, kind string")
        got = {r.equipment_id: r.final_status for r in final_status(items, ev).collect()}
        assert got == _fold_status(initial, events)
