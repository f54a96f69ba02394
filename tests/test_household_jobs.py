"""Consolidation, erasure, recovery, load curves and field profiles, against
plain-Python versions built from the same rows."""

import json
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.conftest import data_root
from vatio.operators import curves
from vatio.plans import history_jobs, readings_reports, store_jobs, topic_reports
from vatio.sinks import retention
from vatio.sinks.erasure import erase_house, message_of
from vatio.streaming.ingest import archive_table, readings_table

SCALES = ["sf0.001", "odd"]
CSV_NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)


def tables(scale):
    return os.path.join(data_root(), scale)


def rows(spark, scale, name):
    return spark.read.parquet(f"{tables(scale)}/{name}.parquet").collect()


def canonical(text):
    text = re.sub(r"^\s+|\s+$", "", text, flags=re.ASCII)
    return str(int(text.split(".")[0] or "0")) if re.fullmatch(r"[+-]?([0-9]+\.?0*|\.0+)", text) else text


def number(text):
    return float(text) if text is not None and CSV_NUMBER.match(text) else None


def flag(text):
    word = (text or "").strip().lower()
    if word in ("true", "t", "yes", "y"):
        return True
    if word in ("false", "f", "no", "n"):
        return False
    return float(word) != 0 if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", word) else None


def same(a, b):
    return brute.same_double(a, b) if isinstance(a, float) or isinstance(b, float) else a == b


@pytest.mark.parametrize("scale", SCALES)
def test_consolidation(spark, scale):
    values = ["consumo_kwh", "temperatura", "irradiacion_solar", "placas", "produccion_solar_kwh"]
    found = defaultdict(list)
    for r in rows(spark, scale, "topic_messages"):
        reason, typed, when = brute.validate(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if reason is None and typed["id_casa"] is not None and when is not None:
            found[canonical(typed["id_casa"]), when].append(((0, r.timestamp, r.partition, r.offset), "topic", [typed[v] for v in values]))
    for r in rows(spark, scale, "message_archive"):
        reason, typed, when = brute.validate(r.data)
        if reason is None and typed["id_casa"] is not None and when is not None:
            found[canonical(typed["id_casa"]), when].append(((1, r.id), "archive", [typed[v] for v in values]))
    for r in rows(spark, scale, "meter_history"):
        when = brute.event_time(r.fecha)
        if r.casa_id is not None and when is not None:
            v = [number(r.consumo_kwh), number(r.temperatura), number(r.irradiacion_solar), flag(r.Tiene_Placas), number(r.Produccion_Solar_kWh)]
            order = tuple((x is None, -(x or 0)) for x in (v[0], v[1], v[2], v[4], v[3]))
            found[canonical(r.casa_id), when].append(((2, *order), "history", v))
    got = store_jobs.reading_consolidation(spark, tables(scale)).collect()
    assert len(got) == len(found)
    for r in got:
        copies = found[r.house, r.event_ts]
        _, source, want = min(copies, key=lambda c: c[0])
        assert (r.source, r.copies) == (source, len(copies))
        assert all(same(r[v], w) for v, w in zip(values, want, strict=True)), (r, want)


def names_house(value, house):
    """Whether parsed JSON holds a key id_casa, at any depth, with ``house``."""
    if isinstance(value, list):
        return any(names_house(v, house) for v in value)
    if not isinstance(value, dict):
        return False
    for key, v in value.items():
        if key.lower() == "id_casa" and not isinstance(v, bool) and isinstance(v, (str, int, float)):
            if canonical(v if isinstance(v, str) else brute.number_text(v)) == house:
                return True
        if names_house(v, house):
            return True
    return False


# Made-up messages around the key that names a house.
MESSAGES = [
    '{"id_casa": 500}', '{"ID_CASA": " 500.0 "}', '{"x": [1, {"y": {"Id_Casa": 5e2}}]}', '{"id\\u005fcasa": "500"}', '{"id_casa": "5000"}',
    '{"note": "\\"id_casa\\":500"}', '{"a": "id_casa", "b": 500}', '{"id_casa": true, "c": ["id_casa", 500]}', '{"id_casa": {"v": 500}}', '{"id_casa": "a\\"500"}',
    '[{"id_casa": 500.0}]', "500", '{"id_casa": 500', "null", '{"id_casa": null, "data": {"id_casa": "\\t500"}}', '{"my_id_casa": 500}', '{"id_casa": 500.5}',
]


def test_house_named_anywhere_in_a_message(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate([*MESSAGES, None])], "i int, data string")
    got = {r.i for r in df.where(message_of("500.0")).collect()}
    assert got == {i for i, m in enumerate(MESSAGES) if names_house(brute.parse(m)[1], "500")}
    assert got == {0, 1, 2, 3, 10, 14}


@pytest.mark.parametrize("scale", SCALES)
def test_erasure_removes_one_house_only(spark, scale, scratch_dir):
    store_jobs.readings_migration(spark, tables(scale), target=f"{scratch_dir}/r")
    readings, archive = readings_table(spark, f"{scratch_dir}/r"), archive_table(spark, f"{scratch_dir}/a").create()
    # A load with nothing but the house, on a day of its own.
    alone = readings.read().where("id_casa = '500'").limit(3).withColumn("ts", F.lit(datetime(2024, 1, 1))).drop("day", "load_id").persist()
    readings.write_load(alone.withColumn("id", -F.col("id")), readings.begin_load("alone", 0, clock=F.lit(None)))
    messages = spark.read.parquet(f"{tables(scale)}/message_archive.parquet")
    archive.write_load(messages, archive.begin_load("m", 0, clock=F.lit(None)))
    before = {(r.id): r for r in readings.read().collect()}
    untouched = {f for f in readings.read().inputFiles()}
    lost = erase_house(readings, archive, " 500.0")
    after = readings.read().collect()
    want = {i for i, r in before.items() if r.id_casa is None or canonical(r.id_casa) != "500"}
    assert {r.id for r in after} == want and len(after) == len(want) and lost["readings"] == len(before) - len(want) > 3
    assert all(all(same(a, b) for a, b in zip(r, before[r.id], strict=True)) for r in after)
    kept = {r.id for r in messages.collect() if not names_house(brute.parse(r.data)[1], "500")}
    assert {r.id for r in archive.read().collect()} == kept and lost["archive"] == messages.count() - len(kept)
    files = set(readings.read().inputFiles())
    assert erase_house(readings, archive, "500") == {"readings": 0, "archive": 0} == erase_house(readings, archive, "no such house")
    assert set(readings.read().inputFiles()) == files
    days = {str(r.day) for i, r in before.items() if i not in want}
    assert {f for f in untouched if re.search("day=([0-9-]+)", f)[1] not in days} <= files


def test_created_table_is_described(spark, scratch_dir):
    table = readings_table(spark, scratch_dir).create()
    empty = table.describe(store_jobs.READINGS_COLUMNS).collect()
    store_jobs.readings_migration(spark, tables("odd"), target=scratch_dir)
    full = table.create().describe(store_jobs.READINGS_COLUMNS).collect()
    consumos = rows(spark, "odd", "consumos")
    assert [r[:4] for r in empty] == [r[:4] for r in full] and {r.filled for r in empty} == {0}
    assert [(r.position, r.name, r.type) for r in full][6:] == [
        (7, "produccion_solar_kwh", "DOUBLE"), (8, "event_ts", "TIMESTAMP"), (9, "ts", "TIMESTAMP"), (10, "day", "DATE")]
    assert [r.filled for r in full[:7]] == [sum(c[r.name] is not None for c in consumos) for r in full[:7]]
    assert [r.filled for r in full[7:]] == [0, len(consumos), len(consumos)] and [r.name for r in full if r.partitioned] == ["day"]


def recovered(text):
    """An earlier message form put right, then validated."""
    value = brute.parse(text)[1]
    if isinstance(value, dict):
        value = value["data"] if isinstance(value.get("data"), dict) else value
        value = {k.upper(): v for k, v in value.items() if k.isupper() and k.lower() in [*brute.FIELDS, "fecha"]} | value
        value |= {k: value[k.upper()] for k in [*brute.FIELDS, "fecha"] if k not in value and k.upper() in value}
        return brute.validate(json.dumps(value))
    return brute.validate(text)


@pytest.mark.parametrize("scale", SCALES)
def test_rejects_are_recovered_once(spark, scale, scratch_dir):
    texts = {("topic", f"{r.partition}:{r.offset}"): None if r.value is None else bytes(r.value).decode("utf-8", "replace")
             for r in rows(spark, scale, "topic_messages")}
    texts |= {("insert", str(r.request_id)): r.body for r in rows(spark, scale, "insert_requests")}
    want = {k: recovered(t) for k, t in texts.items() if brute.validate(t)[0] is not None}
    got = store_jobs.reject_recovery(spark, tables(scale), target=scratch_dir).collect()
    assert {(r.source, r.record) for r in got} == set(want)
    for r in got:
        reason, typed, when = want[r.source, r.record]
        assert r.reason == reason and r.event_ts == when
        assert all(same(r[k], typed[k] if typed else None) for k in brute.FIELDS)
    stored = readings_table(spark, f"{scratch_dir}/readings")
    assert stored.read().count() == sum(r.reason is None for r in got) > 0
    assert Counter(r.event_ts for r in stored.read().collect()) == Counter(r.event_ts for r in got if r.reason is None)
    files = stored.read().inputFiles()
    store_jobs.reject_recovery(spark, tables(scale), target=scratch_dir)
    assert sorted(stored.read().inputFiles()) == sorted(files)


@pytest.mark.parametrize(("scale", "gap"), [("sf0.001", 2), ("odd", 2), ("odd", 400)])
def test_quarter_hours(spark, scale, gap):
    quarter, sums = timedelta(minutes=15), defaultdict(float)
    for r in set(rows(spark, scale, "meter_history")):
        when, kwh = brute.event_time(r.fecha), number(r.consumo_kwh)
        if r.casa_id is not None and when is not None and kwh is not None:
            sums[canonical(r.casa_id), when - (when - datetime(2000, 1, 1)) % quarter] += kwh
    want = {k: (v, False) for k, v in sums.items()}
    ordered = sorted(sums)
    for (house, a), (other, b) in zip(ordered, ordered[1:]):
        if house == other and b - a <= timedelta(hours=gap):
            for i in range(1, (b - a) // quarter):
                x, y = sums[house, a], sums[house, b]
                want[house, a + i * quarter] = (x + (y - x) * i / ((b - a) // quarter), True)
    got = history_jobs.quarter_hour_load(spark, tables(scale), gap).collect()
    assert len(got) == len(want)
    for r in got:
        kwh, estimated = want[r.house, r.interval_start]
        assert r.estimated == estimated and math.isclose(r.kwh, kwh, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize(("scale", "k"), [("sf0.01", 4), ("odd", 4), ("sf0.01", 7)])
def test_groups_of_load_shapes(spark, scale, k):
    cells, held = defaultdict(list), Counter()
    for r in rows(spark, scale, "consumos"):
        if r.id_casa is not None and all(v is not None and math.isfinite(v) for v in (r.consumo_kwh, r.produccion_solar_kwh)):
            house = canonical(r.id_casa)
            held[house] += 1
            cells[house, r.ts.hour // 6].append((r.consumo_kwh, r.produccion_solar_kwh))
    shapes = {}
    for house in held:
        if all((house, i) in cells for i in range(4)):
            means = [sum(v[j] for v in cells[house, i]) / len(cells[house, i]) for j in (0, 1) for i in range(4)]
            if sum(means[:4]) > 0:
                shapes[house] = [m / (sum(means[:4]) / 4) for m in means]
    got = {r.house: r for r in readings_reports.load_shape_groups(spark, tables(scale), k).collect()}
    assert got.keys() == shapes.keys() and all(r.readings == held[h] for h, r in got.items())
    groups = defaultdict(list)
    for house, r in got.items():
        groups[r.group_id].append(shapes[house])
    assert set(groups) == set(range(1, k + 1))

    def mean(points):
        return [sum(p) / len(points) for p in zip(*points)]

    centres = {g: mean(points) for g, points in groups.items()}
    own = {h: math.dist(shapes[h], centres[r.group_id]) for h, r in got.items()}
    nearer = sum(min(math.dist(shapes[h], c) for c in centres.values()) < own[h] - 1e-9 for h in got)
    assert nearer <= max(1, len(got) // 100)
    middle = mean(list(shapes.values()))
    assert sum(d * d for d in own.values()) <= sum(math.dist(s, middle) ** 2 for s in shapes.values()) / 2


def test_steps_of_few_houses_take_few_tasks(spark):
    context = spark.sparkContext
    context.setJobGroup("load-shapes", "k-means on few houses")
    try:
        readings_reports.load_shape_groups(spark, tables("sf0.001"))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [[tracker.getStageInfo(i) for i in tracker.getJobInfo(job).stageIds] for job in tracker.getJobIdsForGroup("load-shapes")]
    tasks = sorted(max(stage.numTasks for stage in job if stage) for job in stages)
    assert tasks[len(tasks) // 2] == 1


def test_groups_without_houses(spark):
    none = spark.createDataFrame([], "id_casa string, consumo_kwh double, produccion_solar_kwh double, ts timestamp")
    assert curves.load_shape_groups(none).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_field_profile(spark, scale):
    kinds = {str: "string", int: "number", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    seen = defaultdict(list)
    for r in rows(spark, scale, "topic_messages"):
        value = brute.parse(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))[1]
        for field, v in (value.items() if isinstance(value, dict) else ()):
            seen[field, kinds[type(v)]].append(r.timestamp)
    got = topic_reports.message_field_profile(spark, tables(scale)).collect()
    assert {(r.field, r.kind): (r.records, r.first_seen, r.last_seen, r.known) for r in got} == {
        k: (len(t), min(t), max(t), k[0] in [*brute.FIELDS, "fecha"]) for k, t in seen.items()}


def clean(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("scale", SCALES)
def test_weekly_reports(spark, scale):
    seen, weeks = set(), defaultdict(list)
    for r in sorted(rows(spark, scale, "consumos"), key=lambda r: r.id):
        payload = tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in (r[k] for k in brute.FIELDS))
        if payload not in seen and r.id_casa is not None:
            weeks[canonical(r.id_casa), r.ts.date() - timedelta(days=r.ts.weekday())].append(r)
        seen.add(payload)
    use = {k: sum(clean(r.consumo_kwh for r in v)) for k, v in weeks.items()}
    made = {k: sum(clean(r.produccion_solar_kwh for r in v)) for k, v in weeks.items()}
    got = readings_reports.weekly_house_report(spark, tables(scale)).collect()
    assert len(got) == len(weeks)
    for r in got:
        k, last = (r.house, r.week), use.get((r.house, r.week - timedelta(days=7)))
        peers = [use[p] for p in use if p[1] == r.week and (made[p] > 0) == r.solar]
        assert close(r.consumo_kwh, use[k]) and close(r.produccion_solar_kwh, made[k]) and r.solar == (made[k] > 0)
        assert close(r.against_last_week, use[k] / last if last and last > 0 else None)
        assert r.peers == len(peers) and close(r.peer_kwh, sum(peers) / len(peers))
        assert r.rank == 1 + sum(round(p, 3) > round(use[k], 3) for p in peers)


@pytest.mark.parametrize(("scale", "least"), [("sf0.001", 10), ("odd", 10), ("odd", 1)])
def test_consumption_shifts(spark, scale, least):
    houses = defaultdict(list)
    for r in rows(spark, scale, "consumos"):
        if r.id_casa is not None and r.consumo_kwh is not None and math.isfinite(r.consumo_kwh):
            houses[canonical(r.id_casa)].append((r.ts, r.id, r.consumo_kwh))
    want = {h for h, v in houses.items() if len(v) >= 2 * least and len({x[2] for x in v}) > 1}
    got = readings_reports.consumption_shifts(spark, tables(scale), least).collect()
    assert {r.house for r in got} == want and len(got) == len(want)

    def spread(values):
        return sum(v * v for v in values) - sum(values) ** 2 / len(values)

    for r in got:
        times, _, kwh = zip(*sorted(houses[r.house]), strict=True)
        sums = {n: spread(kwh[:n]) + spread(kwh[n:]) for n in range(least, len(kwh) - least + 1)} if len(kwh) < 500 else {}
        at = next(n for n in range(least, len(kwh)) if times[n] == r.changed_at and close(r.before_kwh, sum(kwh[:n]) / n))
        assert r.readings == len(kwh) and close(r.after_kwh, sum(kwh[at:]) / len(kwh[at:]))
        assert not sums or sums[at] <= min(sums.values()) * (1 + 1e-7) + 1e-9


def test_retention_survives_a_stop_halfway(spark, scratch_dir, monkeypatch):
    store_jobs.readings_migration(spark, tables("odd"), target=f"{scratch_dir}/r")
    table, consumos = readings_table(spark, f"{scratch_dir}/r"), rows(spark, "odd", "consumos")
    newest = max(r.ts for r in consumos).date()
    old = defaultdict(list)
    for r in consumos:
        if r.ts.date() <= newest - timedelta(days=20):
            old[r.id_casa, r.ts.replace(minute=0, second=0, microsecond=0)].append(r)
    clear, stopped = retention.clear_loads, []

    def stop_halfway(table, loads):
        clear(table, loads[:2])
        stopped.append(len(loads))
        raise RuntimeError("stop injected by the test")

    monkeypatch.setattr(retention, "clear_loads", stop_halfway)
    with pytest.raises(RuntimeError):
        retention.retain_readings(table, f"{scratch_dir}/t", 20)
    monkeypatch.setattr(retention, "clear_loads", clear)
    kept = {f for f in table.read().inputFiles() if datetime.fromisoformat(re.search("day=([0-9-]+)", f)[1]).date() > newest - timedelta(days=20)}
    assert retention.retain_readings(table, f"{scratch_dir}/t", 20) == stopped[0] - 2
    assert retention.retain_readings(table, f"{scratch_dir}/t", 20) == 0
    got = {(r.id_casa, r.hour): r for r in retention.read_hourly_totals(spark, f"{scratch_dir}/t").collect()}
    assert got.keys() == old.keys() and set(table.read().inputFiles()) == kept
    assert table.read().count() + sum(r.readings for r in got.values()) == len(consumos)
    for k, r in got.items():
        assert r.readings == len(old[k])
        for c in ("consumo_kwh", "produccion_solar_kwh", "temperatura", "irradiacion_solar"):
            values = clean(x[c] for x in old[k])
            total = sum(values) if values else None
            assert close(r[c], total if c.endswith("kwh") or total is None else total / len(values))
