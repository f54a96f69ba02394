"""Reports without a SQL statement, checked against plain-Python versions
built from the same rows."""

import json
import math
import os
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from vatio.plans import readings_reports, store_jobs, topic_reports

SCALES = ["sf0.001", "odd"]


def _dir(scale):
    return os.path.join(data_root(), scale)


def _topic(spark, scale):
    rows = spark.read.parquet(f"{_dir(scale)}/topic_messages.parquet").select(
        "partition", "offset", "value", F.unix_micros("timestamp").alias("t")).collect()
    out = []
    for r in rows:
        text = None if r.value is None else bytes(r.value).decode("utf-8", "replace")
        reason, typed, ets = brute.validate(text)
        e_us = None if ets is None else _epoch_us(ets)
        out.append(dict(partition=r.partition, offset=r.offset, value=r.value, t=r.t, reason=reason, typed=typed, e=e_us))
    return out


def _epoch_us(naive_utc):
    from datetime import datetime

    delta = naive_utc - datetime(1970, 1, 1)
    return delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds


@pytest.mark.parametrize("scale", SCALES)
def test_delivery_reports(spark, scale):
    recs = _topic(spark, scale)
    ok = [r for r in recs if r["reason"] is None]
    # late arrivals and clock skew
    late = sorted((r["partition"], r["offset"]) for r in ok if r["e"] is not None and (r["t"] - r["e"]) / 1e6 > 3600)
    got = sorted((r.partition, r.offset) for r in topic_reports.late_arrivals(spark, _dir(scale)).collect())
    assert got == late
    skew = sorted((r["partition"], r["offset"]) for r in ok if r["e"] is not None and r["e"] > r["t"])
    assert sorted((r.partition, r.offset) for r in topic_reports.clock_skew_records(spark, _dir(scale)).collect()) == skew
    # lag stats per house
    lags = defaultdict(list)
    for r in ok:
        if r["e"] is not None and r["typed"]["id_casa"] is not None:
            lags[r["typed"]["id_casa"]].append((r["t"] - r["e"]) / 1e6)
    stats = {r.id_casa: r for r in topic_reports.arrival_lag_stats(spark, _dir(scale)).collect()}
    assert set(stats) == set(lags)
    for h, v in lags.items():
        s = stats[h]
        assert (s.readings, s.min_lag, s.max_lag) == (len(v), min(v), max(v))
        assert math.isclose(s.mean_lag, sum(v) / len(v), rel_tol=1e-9, abs_tol=1e-6)
    # reconciliation
    rec = {r.partition: r for r in topic_reports.ingest_reconciliation(spark, _dir(scale)).collect()}
    for p in {r["partition"] for r in recs}:
        mine = [r for r in recs if r["partition"] == p]
        reasons = Counter(r["reason"] for r in mine)
        g = rec[p]
        assert g.records == len(mine) and g.stored == reasons[None]
        assert all(g[k] == reasons[k] for k in ["malformed_json", "not_object", "empty", "missing_key", "bad_type"])
        assert (g.min_offset, g.max_offset) == (min(r["offset"] for r in mine), max(r["offset"] for r in mine))


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_and_duplicates(spark, scale):
    recs = _topic(spark, scale)
    best = {}
    keep = []
    for r in recs:
        if r["reason"] is not None:
            continue
        key = (r["typed"]["id_casa"], r["e"])
        if None in key:
            keep.append((r["partition"], r["offset"]))
            continue
        order = (r["t"], r["partition"], r["offset"])
        if key not in best or order < best[key]:
            best[key] = order
    keep += [(o[1], o[2]) for o in best.values()]
    got = sorted((r.partition, r.offset) for r in topic_reports.dedup_readings(spark, _dir(scale)).collect())
    assert got == sorted(keep)
    groups = defaultdict(list)
    for r in recs:
        if r["value"] is not None:
            groups[bytes(r["value"])].append((r["t"], r["partition"], r["offset"]))
    want = sorted((len(v), min(v)[1], min(v)[2]) for v in groups.values() if len(v) > 1)
    got = sorted((r.copies, r.first_partition, r.first_offset) for r in topic_reports.duplicate_messages(spark, _dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_undelivered_history(spark, scale):
    recs = _topic(spark, scale)
    delivered = {(r["typed"]["id_casa"], r["e"]) for r in recs if r["reason"] is None}
    hist = spark.read.parquet(f"{_dir(scale)}/meter_history.parquet").collect()
    want = Counter()
    for h in hist:
        ets = brute.event_time(h.fecha)
        if h.casa_id is not None and ets is not None and (h.casa_id, _epoch_us(ets)) not in delivered:
            want[(h.casa_id, h.fecha, h.source_file)] += 1
    got = Counter((r.casa_id, r.fecha, r.source_file) for r in topic_reports.undelivered_history(spark, _dir(scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_archive_queries(spark, scale):
    rows = spark.read.parquet(f"{_dir(scale)}/message_archive.parquet").collect()
    outcome = {r.id: r for r in store_jobs.archive_to_readings(spark, _dir(scale)).collect()}
    for r in rows:
        reason, typed, _ = brute.validate(r.data)
        assert outcome[r.id].reason == reason
    want = []
    for r in rows:
        ok, v = brute.parse(r.data)
        if ok and isinstance(v, dict) and "id_casa" in v:
            x = v["id_casa"]
            if (isinstance(x, str) and x == "500") or (
                isinstance(x, (int, float)) and not isinstance(x, bool) and brute.number_text(x) == "500"
            ):
                want.append(r.id)
    got = sorted(r.id for r in store_jobs.archive_house_lookup(spark, _dir(scale)).collect())
    assert got == sorted(want)


@pytest.mark.parametrize("scale", SCALES)
def test_encode_and_export_round_trip(spark, scale):
    readings = {r.id: r for r in spark.read.parquet(f"{_dir(scale)}/consumos.parquet").collect()}
    fields = ["id_casa", "consumo_kwh", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh"]
    for r in store_jobs.json_encode(spark, _dir(scale)).collect():
        obj = json.loads(r.value)
        assert sorted(obj) == sorted(fields)
        reason, typed, _ = brute.validate(r.value)
        assert reason is None
        src = readings[r.id]
        assert typed["id_casa"] == src.id_casa and typed["placas"] == src.placas
        assert all(brute.same_double(typed[k], src[k]) for k in fields[1:] if k != "placas")
    for r in store_jobs.json_lines_export(spark, _dir(scale)).collect():
        obj = json.loads(r.line)
        src = readings[r.id]
        assert obj["id"] == r.id and obj["timestamp"].endswith("Z") and len(obj["timestamp"]) == 27
        assert obj["data"]["id_casa"] == src.id_casa


@pytest.mark.parametrize("scale", SCALES)
def test_direct_insert_statuses(spark, scale):
    reqs = spark.read.parquet(f"{_dir(scale)}/insert_requests.parquet").collect()
    last = spark.read.parquet(f"{_dir(scale)}/consumos.parquet").agg(F.max("id")).first()[0]
    got = {r.request_id: r for r in store_jobs.direct_insert(spark, _dir(scale)).collect()}
    ids = []
    for q in sorted(reqs, key=lambda q: q.request_id):
        ok, v = brute.parse(q.body)
        if not ok or not v:
            status = 400
        else:
            status = 201 if brute.validate(q.body)[0] is None else 500
        assert got[q.request_id].status == status, q.body
        if status == 201:
            ids.append(got[q.request_id].id)
        else:
            assert got[q.request_id].id is None
    assert all(i > last for i in ids) and ids == sorted(ids) and len(set(ids)) == len(ids)


@pytest.mark.parametrize("scale", SCALES)
def test_quality_reports(spark, scale):
    rows = spark.read.parquet(f"{_dir(scale)}/consumos.parquet").select(
        "*", F.unix_micros("ts").alias("t")).collect()
    # house id variants
    counts = Counter(r.id_casa for r in rows if r.id_casa is not None)
    want = {}
    for h, n in counts.items():
        c = h.strip()
        try:
            import re

            if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", c):
                from decimal import Decimal

                d = Decimal(c)
                if d == d.to_integral_value():
                    c = str(int(d))
        except Exception:
            pass
        if c != h:
            want[h] = (c, n)
    got = {r.id_casa: (r.canonical, r.rows) for r in readings_reports.house_id_variants(spark, _dir(scale)).collect()}
    assert got == want
    # replayed readings
    fields = ["id_casa", "consumo_kwh", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh"]

    def key(r):
        return tuple("NaN" if isinstance(r[f], float) and math.isnan(r[f]) else r[f] for f in fields)

    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append((r.id, r.t))
    want = {}
    for g in groups.values():
        first = min(g)
        for i, t in g:
            if i != first[0]:
                want[i] = (first[0], (t - first[1]) / 1e6)
    got = {r.id: (r.first_id, r.delay_seconds) for r in readings_reports.replayed_readings(spark, _dir(scale)).collect()}
    assert set(got) == set(want)
    assert all(got[i][0] == want[i][0] and math.isclose(got[i][1], want[i][1], abs_tol=1e-6) for i in want)


@pytest.mark.parametrize("scale", SCALES)
def test_temperature_gap_fill(spark, scale):
    rows = spark.read.parquet(f"{_dir(scale)}/consumos.parquet").select(
        "id", "id_casa", "temperatura", F.unix_micros("ts").alias("t")).where("id_casa is not null").collect()
    by = defaultdict(list)
    for r in rows:
        by[r.id_casa].append(r)
    want = {}
    for h, rs in by.items():
        rs.sort(key=lambda r: (r.t, r.id))
        for i, r in enumerate(rs):
            if r.temperatura is not None:
                continue
            valid = lambda x: x.temperatura is not None and not math.isnan(x.temperatura)
            prev = next((x for x in reversed(rs[:i]) if valid(x)), None)
            nxt = next((x for x in rs[i + 1:] if valid(x)), None)
            if prev is None or nxt is None:
                want[r.id] = None
            elif prev.t == nxt.t:
                want[r.id] = (prev.temperatura + nxt.temperatura) / 2
            else:
                want[r.id] = prev.temperatura + (nxt.temperatura - prev.temperatura) * (r.t - prev.t) / (nxt.t - prev.t)
    got = {r.id: r.filled for r in readings_reports.temperature_gap_fill(spark, _dir(scale)).collect()}
    assert set(got) == set(want)
    assert all(brute.same_double(got[i], want[i]) or math.isclose(got[i], want[i], rel_tol=1e-9) for i in want)


def test_gaps_of_a_busy_house_are_filled_in_seconds(spark):
    """200,000 readings of one house, every third with a temperature."""
    from vatio.operators.models import temperature_gap_fill

    rows = spark.range(200_000).select(
        "id", F.lit("500").alias("id_casa"), F.timestamp_seconds(F.col("id") * 60).alias("ts"),
        F.when(F.col("id") % 3 == 0, F.col("id") / 10).alias("temperatura"))
    began = time.monotonic()
    filled = temperature_gap_fill(rows)
    wrong = filled.where(F.coalesce(F.abs(F.col("filled") - F.col("id") / 10) > 1e-6, F.col("id") < 199_998)).count()
    assert wrong == 0 and filled.count() == 133_333 and time.monotonic() - began < 60


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_reports(spark, scale):
    rows = spark.read.parquet(f"{_dir(scale)}/consumos.parquet").collect()
    vals = defaultdict(list)
    for r in rows:
        if r.id_casa is not None and r.consumo_kwh is not None and not math.isnan(r.consumo_kwh):
            vals[r.id_casa].append(r.consumo_kwh)
    for r in readings_reports.approx_consumption_quantiles(spark, _dir(scale)).collect():
        v = sorted(vals[r.id_casa])
        n = len(v)
        assert r.readings == n
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
    recs = _topic(spark, scale)
    days = defaultdict(set)
    counts = Counter()
    from datetime import datetime, timezone

    for r in recs:
        if r["reason"] is None and r["typed"]["id_casa"] is not None:
            d = datetime.fromtimestamp(r["t"] / 1e6, tz=timezone.utc).date()
            days[d].add(r["typed"]["id_casa"])
            counts[d] += 1
    for r in topic_reports.approx_daily_houses(spark, _dir(scale)).collect():
        assert r.records == counts[r.day]
        assert abs(r.houses - len(days[r.day])) <= 0.05 * len(days[r.day])


def test_sample_and_surrogate_ids(spark):
    d = _dir("sf0.01")
    a = sorted(r.id for r in readings_reports.reading_sample(spark, d, seed=5).collect())
    b = sorted(r.id for r in readings_reports.reading_sample(spark, d, seed=5).collect())
    n = spark.read.parquet(f"{d}/consumos.parquet").count()
    assert a == b and len(set(a)) == len(a)
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    ids = store_jobs.surrogate_id(spark, d, last_id=100).join(
        spark.read.parquet(f"{d}/consumos.parquet").select("id", F.unix_micros("ts").alias("t")), "id"
    ).collect()
    ordered = sorted(ids, key=lambda r: (r.t, r.id))
    new = [r.new_id for r in ordered]
    assert new == sorted(new) and len(set(new)) == len(new) and new[0] > 100


@pytest.mark.parametrize("scale", SCALES)
def test_event_times_and_reject_shares(spark, scale):
    recs = _topic(spark, scale)
    got = {(r.partition, r.offset): r for r in topic_reports.event_time_parse(spark, _dir(scale)).collect()}
    want = {}
    for r in recs:
        text = None if r["value"] is None else bytes(r["value"]).decode("utf-8", "replace")
        ok, v = brute.parse(text)
        if ok and isinstance(v, dict):
            f = v.get("fecha")
            f = f if isinstance(f, str) else None
            want[(r["partition"], r["offset"])] = (f, brute.event_time(f))
    assert set(got) == set(want)
    assert all((got[k].fecha, got[k].event_ts) == w for k, w in want.items())
    from datetime import datetime, timezone

    per_day = Counter()
    per_reason = Counter()
    for r in recs:
        d = datetime.fromtimestamp(r["t"] / 1e6, tz=timezone.utc).date()
        per_day[d] += 1
        if r["reason"] is not None:
            per_reason[(d, r["reason"])] += 1
    got = {(r.day, r.reason): (r.records, r.share) for r in topic_reports.reject_reason_daily(spark, _dir(scale)).collect()}
    assert set(got) == set(per_reason)
    assert all(got[k][0] == n and math.isclose(got[k][1], n / per_day[k[0]]) for k, n in per_reason.items())


def _canon(v):
    """JSON value with every number as a float (number spelling is open)."""
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return {k: _canon(x) for k, x in v.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_lag_percentiles_rank_error(spark, scale):
    from datetime import datetime, timezone

    lags = defaultdict(list)
    for r in _topic(spark, scale):
        if r["reason"] is None and r["e"] is not None:
            d = datetime.fromtimestamp(r["t"] / 1e6, tz=timezone.utc).date()
            lags[d].append((r["t"] - r["e"]) / 1e6)
    got = topic_reports.approx_lag_percentiles(spark, _dir(scale)).collect()
    assert {r.day for r in got} == set(lags)
    for r in got:
        v = sorted(lags[r.day])
        n = len(v)
        assert r.records == n
        for q, x in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            ranks = [i + 1 for i, y in enumerate(v) if math.isclose(y, x, abs_tol=1e-6)]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
