"""Visits, transitions and co-visit clusters against direct computations in Python."""

import datetime as dt
import random

from pyspark.sql import Row

from coursepulse.operators.graph import connected_components
from coursepulse.operators.sessions import sessions, transitions
from coursepulse.plans.behaviour import co_visits


def _rows(seed=3):
    """Clean-log rows made up for the test."""
    rng = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 0, 0)
    rows = []
    for i in range(1500):
        # One hot address that keeps requesting across many hours, plus a crowd of quiet ones.
        ip = "10.0.0.1" if i % 3 == 0 else f"20.0.{rng.randrange(4)}.{rng.randrange(6)}"
        t = base + dt.timedelta(seconds=rng.choice([rng.randrange(0, 3 * 86400), i * 120]))
        rows.append(Row(ip=ip, event_time=t, courseType=rng.choice(["article", "video"]),
                        courseId=rng.randrange(8), file=f"f{rng.randrange(2)}", line_no=i,
                        day=t.strftime("%Y-%m-%d")))
    return rows


def _sessions_direct(rows, gap=1800):
    out = []
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r.ip, []).append(r)
    for ip, rs in by_ip.items():
        rs.sort(key=lambda r: r.event_time)
        cur = [rs[0]]
        for r in rs[1:]:
            if (r.event_time - cur[-1].event_time).total_seconds() > gap:
                out.append(cur)
                cur = []
            cur.append(r)
        out.append(cur)
    return sorted((s[0].ip, s[0].event_time, s[-1].event_time, len(s), len({(r.courseType, r.courseId) for r in s}))
                  for s in out)


def test_sessions_match_direct_computation(spark):
    rows = _rows()
    got = sessions(spark.createDataFrame(rows)).collect()
    assert sorted(tuple(r) for r in got) == _sessions_direct(rows)


def test_transitions_match_direct_computation(spark):
    rows = _rows(5)
    got = {(r.from_course, r.to_course): r.transitions for r in transitions(spark.createDataFrame(rows)).collect()}
    want = {}
    by_ip = {}
    for r in rows:
        by_ip.setdefault(r.ip, []).append(r)
    for rs in by_ip.values():
        rs.sort(key=lambda r: (r.event_time, r.file, r.line_no))
        for a, b in zip(rs, rs[1:]):
            if (b.event_time - a.event_time).total_seconds() <= 1800 and a.courseId != b.courseId:
                want[(a.courseId, b.courseId)] = want.get((a.courseId, b.courseId), 0) + 1
    assert got == want


def test_co_visits_match_direct_computation(spark):
    rows = _rows(7)
    got = {(r.course_a, r.course_b): r.ip_days for r in co_visits(spark.createDataFrame(rows), 5).collect()}
    baskets = {}
    for r in rows:
        baskets.setdefault((r.ip, r.day), set()).add(r.courseId)
    want = {}
    for courses in baskets.values():
        for a in courses:
            for b in courses:
                if a < b:
                    want[(a, b)] = want.get((a, b), 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 5}


def test_connected_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100, 101), (101, 102), (5, 5)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: min(members[find(n)]) for n in nodes}
    df = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == want


def test_nearest_rank_matches_sorting(spark):
    from coursepulse.plans.analytics import nearest_rank

    rng = random.Random(9)
    # One group holds most values, including negatives, zeros and repeats (made up for the test).
    values = [("hot", rng.choice([rng.randrange(-50, 50), rng.randrange(0, 10**9), 0, 7])) for _ in range(3000)]
    values += [(f"g{i}", rng.randrange(0, 100)) for i in range(40) for _ in range(rng.randrange(1, 6))]
    df = spark.createDataFrame(values, "k STRING, v BIGINT").groupBy("k", "v").count().withColumnRenamed("count", "n")
    got = {r.k: (r.p50, r.p95, r._max) for r in nearest_rank(df, ["k"], "v", {"p50": 0.5, "p95": 0.95}).collect()}
    groups = {}
    for k, v in values:
        groups.setdefault(k, []).append(v)
    for k, vs in groups.items():
        vs.sort()
        n = len(vs)
        assert got[k] == (vs[-(-n // 2) - 1], vs[-(-95 * n // 100) - 1], vs[-1]), k
