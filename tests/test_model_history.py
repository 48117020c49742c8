"""Models in force and label histories against a plain look-up."""

import datetime as dt
import random

from vectorfold.operators.model_history import history_of, label_in_force
from vectorfold.plans.history import assign_in_force, label_history
from vectorfold.streaming.vectors import stream_dir

START = dt.datetime(2026, 3, 1)
SCHEMA = "point_id bigint, source string, sent_at timestamp_ntz, arrived_at timestamp_ntz, features array<double>"


def hour(n):
    return START + dt.timedelta(hours=n)


def made_up_saves(draw):
    saves = []
    for name, first in (("fleet-2026-02", 3), ("fleet-2026-03", 20)):
        for cluster in range(3):
            for when in {first + cluster, *(draw.randint(first, 60) for _ in range(4))}:
                saves.append((name, cluster, [draw.random() * 4 for _ in range(8)], hour(when)))
    return saves


def expected(saves, moment, vector):
    """Model and cluster for one moment, straight from the rules."""
    ready = []
    for name in {s[0] for s in saves}:
        since = max(min(s[3] for s in saves if s[:2] == (name, c)) for c in {s[1] for s in saves if s[0] == name})
        if since <= moment:
            ready.append((since, name))
    if not ready:
        return None
    name = max(ready)[1]
    centres = {c: max((s[3], s[2]) for s in saves if s[:2] == (name, c) and s[3] <= moment)[1]
               for c in {s[1] for s in saves if s[0] == name and s[3] <= moment}}
    return name, min(centres, key=lambda c: (sum((a - b) ** 2 for a, b in zip(centres[c], vector)), c))


def rows(draw, n=400):
    return [(i % 60, "s", hour(0), hour(draw.randint(0, 80)), [draw.random() * 4 for _ in range(8)]) for i in range(n)]


def history(saves):
    return history_of([dict(zip(("model_name", "cluster_id", "centroid", "moment"), s, strict=True)) for s in saves])


def test_label_in_force(spark):
    draw = random.Random(1)
    saves, own = made_up_saves(draw), rows(draw)
    found = label_in_force(spark.createDataFrame(own, SCHEMA), history(saves)).collect()
    assert len(found) == len(own)
    for r in found:
        want = expected(saves, r.arrived_at, r.features)
        assert (None if r.model_name is None else (r.model_name, r.cluster_id)) == want
        assert (r.distance is None) == (want is None)


def test_label_history(spark):
    draw = random.Random(2)
    saves, own = made_up_saves(draw), rows(draw)
    own += own[:50] + [(*r[:4], [0.0] * 8) for r in own[50:80]]  # repeated and contradicting rows
    found = label_history(spark.createDataFrame(own, SCHEMA), history(saves)).collect()
    agreed = {}
    for r in own:
        agreed.setdefault((r[0], r[3]), set()).add(tuple(r[4]))
    for point in range(60):
        periods = sorted((r for r in found if r.point_id == point), key=lambda r: r.valid_from)
        assert all(a.valid_to == b.valid_from and a[3:] != b[3:] for a, b in zip(periods, periods[1:]))
        assert not periods or periods[-1].valid_to is None
        for n in range(90):
            known = [(t, v) for (p, t), vs in agreed.items() if p == point and t <= hour(n) and len(vs) == 1 for v in vs]
            want = expected(saves, hour(n), max(known)[1]) if known else None
            at = [tuple(p[3:]) for p in periods if p.valid_from <= hour(n) and (p.valid_to is None or hour(n) < p.valid_to)]
            assert at == ([want] if want else [])


def test_stream_resumes_and_takes_up_new_centres(spark, scratch):
    draw = random.Random(3)
    saves, by_row = made_up_saves(draw), {(r[0], r[3]): r for r in rows(draw, 500)}
    own = sorted(by_row.values(), key=lambda r: r[3])
    feed, job = f"{scratch}/feed", f"{scratch}/job"

    def arrive(part, known):
        spark.createDataFrame(part, SCHEMA).coalesce(2).write.mode("append").parquet(feed)
        return assign_in_force(stream_dir(spark, feed, 1), history(known), job)

    assert arrive(own[:250], [s for s in saves if s[3] <= own[249][3]]).count() == 250
    found = arrive(own[250:], saves).collect()
    assert len(found) == len(own)
    assert assign_in_force(stream_dir(spark, feed), history(saves), job).count() == len(own)
    for r in found:
        assert expected(saves, r.arrived_at, by_row[r.point_id, r.arrived_at][4]) == (r.model_name and (r.model_name, r.cluster_id))
