"""Reading paths, influence, visitor sketches and level shifts against direct computations on made-up rows."""

import math
import random
from itertools import combinations, permutations

import numpy as np

from coursepulse.plans import levels, reading, visitor_store


def test_paths_are_those_that_enough_users_follow(spark):
    rng = random.Random(3)
    users = {u: {c: c + rng.randrange(4) for c in rng.sample(range(7), rng.randrange(1, 7))} for u in range(40)}
    rows = [(u, c, t) for u, reads in users.items() for c, t in reads.items()]
    got = reading.reading_paths(spark.createDataFrame(rows, "user long, courseId long, at long"), min_share=0.1)
    readers = sum(len(reads) >= 3 for reads in users.values())
    want = {}
    for n in range(3, 8):
        for path in permutations(range(7), n):
            follow = sum(all(c in r for c in path) and all(r[a] < r[b] for a, b in zip(path, path[1:])) for r in users.values())
            if follow >= max(3, 0.1 * readers):
                want[path] = follow
    assert want and {tuple(r.path): r.users for r in got.collect()} == want
    assert reading.reading_paths(spark.createDataFrame([(1, 1, 1)], "user long, courseId long, at long")).count() == 0


def test_influence_solves_the_linear_system(spark):
    rng = random.Random(5)
    moves = [(a, b, rng.randrange(1, 50)) for a in range(9) for b in range(12) if a != b and rng.random() < 0.4]
    nodes = sorted({x for m in moves for x in m[:2]})
    n, at = len(nodes), {c: i for i, c in enumerate(nodes)}
    step = np.zeros((n, n))
    for a, b, w in moves:
        step[at[b], at[a]] = w
    totals = step.sum(0)
    step[:, totals == 0], totals[totals == 0] = 1 / n, 1
    want = np.linalg.solve(np.eye(n) - 0.85 * step / totals, np.full(n, 0.15 / n))
    got = {r.courseId: r.score for r in reading.influence(spark.createDataFrame(moves, "from_course long, to_course long, transitions long")).collect()}
    assert set(got) == set(nodes) and math.isclose(sum(got.values()), 1)
    assert all(math.isclose(got[c], want[at[c]], rel_tol=1e-3) for c in nodes)
    assert reading.influence(spark.createDataFrame([], "from_course long, to_course long, transitions long")).count() == 0


def test_sketches_answer_ranges_and_replace_single_days(spark, scratch):
    rng = random.Random(8)
    rows = [(f"2024-03-{d:02}", c, f"10.0.{rng.randrange(9)}.{rng.randrange(250)}") for d in range(1, 13) if d != 6 for c in (1, 2)
            for _ in range(400 if c == 1 else 3)]
    frame = spark.createDataFrame(rows, "day string, courseId long, ip string")
    visitor_store.write_sketches(frame, scratch)
    visitors = lambda c, first, last: len({ip for day, course, ip in rows if course == c and first <= day <= last})
    stored = visitor_store.read_sketches(spark, scratch)
    for r in visitor_store.running_visitors(stored).collect():
        week = f"2024-03-{max(1, int(r.day[-2:]) - 6):02}"
        assert math.isclose(r.week_visitors_est, visitors(r.courseId, week, r.day), rel_tol=0.1)
        assert math.isclose(r.total_visitors_est, visitors(r.courseId, "", r.day), rel_tol=0.1)
    for r in visitor_store.visitors_between(stored, "2024-03-03", "2024-03-05").collect():
        assert math.isclose(r.visitors_est, visitors(r.courseId, "2024-03-03", "2024-03-05"), rel_tol=0.1)
    visitor_store.reload_day(frame.where("courseId = 2"), scratch, "2024-03-04")
    left = {(r.day, r.courseId) for r in visitor_store.read_sketches(spark, scratch).select("day", "courseId").collect()}
    assert left == {r[:2] for r in rows} - {("2024-03-04", 1)}


def test_cuts_are_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(150):
        n = int(rng.integers(1, 13))
        counts = rng.poisson(np.where(np.arange(n) < rng.integers(0, n + 1), rng.choice([0, 1, 4]), rng.choice([0, 2, 9])))
        options = []
        for k in range(n // 3 if n >= 6 else 0):
            options += [[*c, n] for c in combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip((0, *c), (*c, n)))]

        def cost(cuts):
            total = 0.0
            for a, b in zip([0, *cuts], cuts):
                part = counts[a:b]
                total += 3 * math.log(n) + sum(2 * x * math.log(x / part.mean()) for x in part.tolist() if x)
            return round(total, 7), len(cuts), cuts

        assert levels.best_cut(counts) == min(options or [[n]], key=cost)


def test_a_courses_stretches_cover_every_day(spark, small):
    rows = levels.traffic_level_shifts(spark, small).collect()
    by_course = {}
    for r in sorted(rows, key=lambda r: r.from_day):
        by_course.setdefault(r.courseId, []).append((int(r.from_day[-2:]), int(r.to_day[-2:])))
    assert by_course and all(
        s[0][0] == 1 and s[-1][1] == 14 and all(a[1] + 1 == b[0] for a, b in zip(s, s[1:])) for s in by_course.values())
