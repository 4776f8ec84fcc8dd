"""Tick assembly: hand vectors, a plain-Python replay of the odd tables, and the scalable fill."""

import datetime as dt
import hashlib
import json
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.operators.fill import carry_forward, latest_before, number_rows
from quoteloom.sources.tables import read_table
from tests.compare import assert_same, spark_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2030, 1, 1, tzinfo=UTC)


def frames_df(spark, payloads):
    rows = [(i + 1, T0 + dt.timedelta(seconds=i), "gw-test", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.BROKER_FRAMES)


# --- a plain-Python statement of frames_to_ticks ------------------------------------------

_NUM = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
_INT = re.compile(r"^\s*[+-]?\d+\s*$")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return json.dumps(v)


def _num(s):
    return float(s) if s is not None and _NUM.match(s) else None


def _plain(x: float) -> str:
    r = repr(x)
    if "e" in r or "E" in r:
        from decimal import Decimal
        r = format(Decimal(r), "f")
        if "." not in r:
            r += ".0"
    return r


def brute_universe(listings):
    first = {}
    for r in sorted(listings, key=lambda r: r["seq"]):
        if r["root"] in ("CL", "NG") and r["conid"] not in first:
            first[r["conid"]] = r
    out = {}
    for root in ("CL", "NG"):
        rows = [r for r in first.values() if r["root"] == root and r["expiry"] and re.fullmatch(r"[0-9]{8}", r["expiry"])]
        rows.sort(key=lambda r: (int(r["expiry"]), r["seq"]))
        for r in rows[:7]:
            e = r["expiry"]
            m = int(e[4:6])
            out[r["conid"]] = root + ("FGHJKMNQUVXZ"[m - 1] if 1 <= m <= 12 else "") + e[2:4]
    return out


def brute_ticks(frames, listings):
    universe = brute_universe(listings)
    once = {}
    for f in frames:
        once.setdefault(f["seq"], f)
    state = {}
    out = []
    for f in sorted(once.values(), key=lambda f: f["seq"]):
        try:
            d = json.loads(f["payload"]) if f["payload"] is not None else None
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        topic = _text(d.get("topic"))
        if topic is None or topic.split("+")[0] != "smd":
            continue
        conid_text = _text(d.get("conid"))
        conid = int(conid_text) if conid_text is not None and _INT.match(conid_text) else None
        if conid not in universe:
            continue
        st = state.setdefault(conid, {})
        for k in ("31", "7059", "7697", "55", "6509", "_updated"):
            v = _text(d.get(k))
            if v is not None:
                st[k] = v
        if any(st.get(k) is None for k in ("31", "7059", "55", "6509", "_updated")):
            continue
        price, size = _num(st["31"]), _num(st["7059"])
        oi_text = st.get("7697")
        oi = None
        if oi_text is not None:
            v = _num(oi_text.split("K")[0])
            oi = int(v) if v is not None else None
        upd = int(st["_updated"]) if _INT.match(st["_updated"]) else None
        if price is None or size is None or (oi_text is not None and oi is None) or upd is None:
            continue
        ident = ["interactive_brokers_web_api_realtime_stream", "CME", universe[conid], "futures", str(upd),
                 _plain(price), "1_USdollar", _plain(size), "1_contract"]
        out.append((f["seq"], universe[conid], price, size, upd * 1000, oi,
                    hashlib.sha256("\u0001".join(ident).encode()).hexdigest()))
    return out


def test_carry_forward_equals_one_level_window(spark):
    rnd = random.Random(7)
    rows = []
    for seq in range(1, 400):
        rows.append((rnd.choice(["a", "b", "c"]), seq, rnd.choice([None, None, rnd.randint(0, 9)]),
                     rnd.choice([None, "x", "y"])))
    df = spark.createDataFrame(rows, "k string, seq long, v1 int, v2 string")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = spark_rows(df.select("k", "seq", "v1", "v2", F.last("v1", True).over(w).alias("filled_v1"),
                                F.last("v2", True).over(w).alias("filled_v2")))
    for bucket in (1, 3, 17, 1000):
        got = carry_forward(df, ["k"], "seq", ["v1", "v2"], bucket)
        assert_same(spark_rows(got.select("k", "seq", "v1", "v2", "filled_v1", "filled_v2")), want)


def test_latest_before_and_numbering(spark):
    ev = spark.createDataFrame([("a", s) for s in (2, 5, 9, 12)] + [("b", 3)], "code string, seq long")
    ctl = spark.createDataFrame([("a", 1, "X"), ("a", 6, "Y"), ("b", 4, "Z")], "code string, seq long, state string")
    for bucket in (2, 100):
        got = {(r.code, r.seq): r.asof_state for r in latest_before(ev, ctl, ["code"], "seq", ["state"], bucket).collect()}
        assert got == {("a", 2): "X", ("a", 5): "X", ("a", 9): "Y", ("a", 12): "Y", ("b", 3): None}
    n = number_rows(ev, ["code"], F.floor(F.col("seq") / 4), ["seq"], "i")
    assert {(r.code, r.seq): r.i for r in n.collect()} == {("a", 2): 1, ("a", 5): 2, ("a", 9): 3, ("a", 12): 4, ("b", 3): 1}
