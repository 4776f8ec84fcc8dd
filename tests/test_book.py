"""Legacy feed: book step vectors, and a plain-Python replay of gating, sessions, books and trades."""

import pytest

from quoteloom.operators.book import apply_operation, new_side
from quoteloom.plans import legacy
from quoteloom.sources.tables import read_table
from tests.compare import assert_same, spark_rows

INSERT, UPDATE, DELETE = 0, 1, 2
ASK, BID = 0, 1


def book_after(side, depth, *steps):
    """Prices of one side after ``(operation, position, price)`` steps, and what the last step emitted and broke."""
    levels = new_side(depth)
    for n, (op, position, price) in enumerate(steps):
        emitted, broken = apply_operation(levels, side, op, position, price, 5.0, 1000 + n)
    return levels[0], emitted, broken


def filled(depth, first, step):
    return [(INSERT, i, first + i * step) for i in range(depth)]


def test_insert_moves_deeper_levels_and_drops_the_last():
    prices, emitted, broken = book_after(ASK, 3, *filled(3, 61, 1), (INSERT, 1, 61.5))
    assert (prices, emitted, broken) == ([61, 61.5, 62], [1, 2], None)


def test_update_overwrites_one_level_even_out_of_order():
    assert book_after(BID, 3, *filled(2, 40, -1), (UPDATE, 1, 47)) == ([40, 47, 0], [1], None)


def test_delete_moves_deeper_levels_up_and_empties_the_last():
    assert book_after(BID, 3, *filled(3, 40, -1), (DELETE, 0, 0)) == ([39, 38, 0], [0, 1, 2], None)


@pytest.mark.parametrize("side, price", [(ASK, 59), (BID, 63)])
def test_level_better_than_the_one_before_breaks_order(side, price):
    assert book_after(side, 4, (INSERT, 0, 61), (INSERT, 1, price)) == ([61, price, 0, 0], [], "not_monotonic")


def test_level_behind_an_empty_one_is_a_hole():
    assert book_after(ASK, 4, (INSERT, 0, 61), (INSERT, 2, 64)) == ([61, 0, 64, 0], [], "hole")


def test_full_book_keeps_its_depth():
    prices, emitted, broken = book_after(ASK, 12, *filled(12, 30, 0.5), (INSERT, 0, 29))
    assert prices == [29, *(30 + i * 0.5 for i in range(11))]
    assert (emitted, broken) == (list(range(12)), None)


# --- plain-Python replay of the legacy feed -----------------------------------------------


def brute_request_ids(listings):
    out, req = [], 5001
    for root in ("CL", "NG"):
        rows = [r for r in listings if r["root"] == root and r["contract_month"]]

        def num(r):
            m = r["contract_month"][:6]
            try:
                return (0, int(m), r["seq"]) if m.strip() == m else (1, 0, r["seq"])
            except ValueError:
                return (1, 0, r["seq"])

        kept = {}
        for r in sorted(rows, key=num):
            m = r["contract_month"][:6]
            if m and m not in kept and len(kept) < 8:
                kept[m] = r
        for m, r in kept.items():
            out.append((req, root, r["seq"], r["local_symbol"], m, r["local_symbol"] or root))
            req += 1
    return out


def brute_legacy(listings, control, depth_ops, trades):
    ids = {r[0]: r[5] for r in brute_request_ids(listings)}
    codes = set(ids.values())
    events = [("c", r) for r in control if r["symbol_code"] in codes and r["feed"] in ("tick", "l2")]
    events += [("d", r) for r in depth_ops if r["req_id"] in ids]
    events += [("t", r) for r in trades if r["req_id"] in ids]
    state, books = {}, {}
    changes, violations, kept_trades = [], [], []
    for kind, r in sorted(events, key=lambda e: e[1]["seq"]):
        if kind == "c":
            key = (r["symbol_code"], r["feed"])
            was = state.get(key, False)
            now = r["state"] == "VALID" and r["status"] == "ON"
            state[key] = now
            if now and not was and r["feed"] == "l2":
                books[r["symbol_code"]] = {0: new_side(), 1: new_side()}
            continue
        code = ids[r["req_id"]]
        if kind == "t":
            if state.get((code, "tick"), False):
                kept_trades.append(r["seq"])
            continue
        if not state.get((code, "l2"), False):
            continue
        op, side, pos, price = r["operation"], r["side"], r["position"], r["price"]
        size = float(r["size"]) if r["size"] not in (None, "") else 0.0
        reason = None
        if op not in (0, 1, 2):
            reason = "bad_operation"
        elif side not in (0, 1):
            reason = "bad_side"
        elif not 0 <= pos < 12:
            reason = "bad_position"
        elif op in (0, 1) and price < 0:
            reason = "negative_price"
        elif op in (0, 1) and size < 0:
            reason = "negative_size"
        if reason:
            violations.append((r["seq"], reason))
            continue
        book = books[code][side]
        ts = int(r["received_at"].timestamp() * 1000)
        emitted, bad = apply_operation(book, side, op, pos, price, size, ts)
        if bad:
            violations.append((r["seq"], bad))
        for p in emitted:
            changes.append((r["seq"], code, side, p, book[0][p], book[1][p], book[2][p]))
    return sorted(changes), sorted(violations), sorted(kept_trades)


@pytest.fixture(scope="module")
def odd_replay(spark, data_dir):
    base = f"{data_dir}/odd"
    tables = {t: [r.asDict() for r in read_table(spark, base, t).collect()]
              for t in ("legacy_listings", "feed_control", "depth_updates", "trade_prints")}
    return base, brute_legacy(tables["legacy_listings"], tables["feed_control"], tables["depth_updates"],
                              tables["trade_prints"]), tables


def test_request_ids_match_plain_walk(spark, odd_replay):
    base, _, tables = odd_replay
    want = sorted(brute_request_ids(tables["legacy_listings"]))
    got = sorted(tuple(r) for r in legacy.legacy_request_ids(spark, base).collect())
    assert got == want


def test_book_feed_matches_plain_replay(spark, odd_replay):
    base, (changes, violations, _), _ = odd_replay
    got = legacy.legacy_book_feed(spark, base).selectExpr(
        "seq", "trading_symbol", "side", "position", "price", "size", "update_time").collect()
    assert sorted(tuple(r) for r in got) == changes
    bad = legacy.book_violations(spark, base).select("seq", "reason").collect()
    assert sorted(tuple(r) for r in bad) == violations


def test_trade_feed_matches_plain_gate(spark, odd_replay):
    base, (_, _, kept), _ = odd_replay
    got = sorted(r.seq for r in legacy.legacy_trade_feed(spark, base).select("seq").collect())
    assert got == kept


@pytest.mark.parametrize("chunk_size", [5, 997])
def test_fold_is_the_same_for_any_chunk_size(spark, data_dir, chunk_size):
    from pyspark.sql import functions as F

    from quoteloom.operators import book, contracts

    base = f"{data_dir}/odd"
    ids = contracts.legacy_request_ids(read_table(spark, base, "legacy_listings"))
    inputs = book.book_inputs(read_table(spark, base, "depth_updates"), read_table(spark, base, "feed_control"), ids)
    ops = inputs.where(F.col("arg_reason").isNull())
    assert_same(spark_rows(book.fold_books(ops, chunk_size=chunk_size)), spark_rows(book.fold_books(ops)))


def test_slot_map_equals_direct_replay():
    import random

    from quoteloom.operators.book import apply_slot_map, map_operation, new_slot_map

    rng = random.Random(7)
    start = [[float(rng.randint(0, 9)) for _ in range(12)], [1.0] * 12, list(range(12))]
    direct = [list(a) for a in start]
    slots = new_slot_map()
    for i in range(200):
        op, pos = rng.randint(0, 2), rng.randint(0, 11)
        price, size = float(rng.randint(1, 99)), float(rng.randint(1, 5))
        apply_operation(direct, 0, op, pos, price, size, 1000 + i)
        map_operation(slots, op, pos, price, size, 1000 + i)
    assert apply_slot_map(start, slots) == direct
