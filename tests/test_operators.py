"""Operators against brute force on small built inputs, odd rows included."""

from datetime import date, timedelta
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.operators.graph import connected_components, star_edges, team_totals
from ledgerlake.plans.camp_reports import children_per_parent
from ledgerlake.plans.hierarchy import org_chain_depth

intervals = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20_000), st.integers(1, 9_000)),
                     min_size=0, max_size=40)


ranges = st.lists(st.tuples(st.integers(0, 1), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 30))),
                  min_size=0, max_size=30)


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for u, v in edges:
        parent[find(u)] = find(v)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    return {x: min(g) for g in groups.values() for x in g}


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 40), st.integers(1, 15)), min_size=1, max_size=60))
def test_star_edges_and_components_match_union_find(spark, claims):
    df = spark.createDataFrame(claims + [(None, 3), (7, None)], "employee_id long, expense_id long")
    edges = star_edges(df, "employee_id", "expense_id")
    got = {r.node: r.component for r in connected_components(edges).collect()} if edges.count() else {}
    by_expense = {}
    for e, x in claims:
        by_expense.setdefault(x, set()).add(e)
    pairs = [(a, b) for members in by_expense.values() for a, b in combinations(sorted(members), 2)]
    assert got == _components(pairs)


def test_chain_walk_handles_loops_dangling_and_self(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 5), (5, 6), (6, 4), (7, 6), (8, 8), (9, 404), (10, 9)]
    emp = spark.createDataFrame(rows, "employee_id long, manager_id long")
    got = {r.employee_id: (r.depth, r.top_id, r.in_cycle) for r in org_chain_depth(emp).collect()}
    assert got == {1: (0, 1, False), 2: (1, 1, False), 3: (2, 1, False), 4: (2, None, True),
                   5: (2, None, True), 6: (2, None, True), 7: (3, None, True), 8: (0, None, True),
                   9: (0, 9, False), 10: (1, 9, False)}
    weights = spark.createDataFrame([(i, i * 10) for i in range(1, 11)], "id long, w long")
    teams = {r.id: (r.team_size, int(r.team_total)) for r in
             team_totals(emp, "employee_id", "manager_id", weights).collect()}
    assert teams[4] == teams[5] == teams[6] == (4, 40 + 50 + 60 + 70)
    assert teams[7] == (1, 70) and teams[8] == (1, 80)
    assert teams[1] == (3, 60) and teams[2] == (2, 50) and teams[9] == (2, 190)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(1, 30)), min_size=1, max_size=30))
def test_chain_summary_and_teams_match_walks(spark, managers):
    rows = [(i + 1, m) for i, m in enumerate(managers)]
    nxt = dict(rows)
    want_depth, want_team = {}, {i: set() for i, _ in rows}
    for start, _ in rows:
        path, cur = [start], start
        while nxt.get(cur) in nxt and nxt[cur] not in path:
            cur = nxt[cur]
            path.append(cur)
        looped = nxt.get(cur) in nxt
        want_depth[start] = (len(path) - 1, None if looped else cur, looped)
        for node in path:
            want_team[node].add(start)
    emp = spark.createDataFrame(rows, "employee_id long, manager_id long")
    got = {r.employee_id: (r.depth, r.top_id, r.in_cycle) for r in org_chain_depth(emp).collect()}
    assert got == want_depth
    weights = spark.createDataFrame([(i, i) for i, _ in rows], "id long, w long")
    teams = {r.id: (r.team_size, int(r.team_total)) for r in
             team_totals(emp, "employee_id", "manager_id", weights).collect()}
    assert teams == {k: (len(v), sum(v)) for k, v in want_team.items()}


def test_children_per_parent_counts_a_student_once(spark):
    rows = [(1, 100, 200), (2, 100, None), (3, 200, 200), (4, None, 100)]
    df = spark.createDataFrame(rows, "student_id long, primary_parent_id long, secondary_parent_id long")
    got = {r.parent_id: (r.n_children, r.n_primary) for r in children_per_parent(df).collect()}
    assert got == {100: (3, 2), 200: (2, 1)}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6)), min_size=1, max_size=60), st.integers(1, 4))
def test_top_k_with_ties_matches_rank(spark, rows, k):
    from ledgerlake.operators.running import top_k_with_ties
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g int, v int")
    got = {(r.id, r.rank) for r in top_k_with_ties(df, ["g"], "v", k, salts=3).collect()}
    want = set()
    for i, g, v in data:
        rank = 1 + sum(1 for _, g2, v2 in data if g2 == g and v2 > v)
        if rank <= k:
            want.add((i, rank))
    assert got == want


def test_running_aggregate_over_a_hot_group(spark):
    from ledgerlake.operators.running import running_aggregate
    # One group holds most rows, so it spans several buckets.
    data = [(0 if i % 4 else 1, i, i % 7) for i in range(400)]
    df = spark.createDataFrame(data, "g int, o int, v int")
    got = {(r.g, r.o): (r.s, r.m) for r in
           running_aggregate(running_aggregate(df, ["g"], ["o"], "v", "s"), ["g"], ["o"], "v", "m", how="max",
                             inclusive=False, num_buckets=5).collect()}
    for g, o, v in data:
        earlier = [v2 for g2, o2, v2 in data if g2 == g and o2 < o]
        assert got[(g, o)] == (sum(earlier) + v, max(earlier) if earlier else None)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20), st.one_of(st.none(), st.integers(-3, 10))),
                max_size=25),
       st.lists(st.tuples(st.integers(1, 4), st.integers(0, 25)), min_size=1, max_size=25))
def test_uncovered_days_match_brute_force(spark, perms, asks):
    from ledgerlake.plans.camp_reports import uncovered_days
    base = date(2018, 6, 1)
    p_rows = [(s, base + timedelta(days=a), None if d is None else base + timedelta(days=a + d)) for s, a, d in perms]
    days = sorted({(s, base + timedelta(days=a)) for s, a in asks})
    pdf = spark.createDataFrame(p_rows, "student_id long, permission_start_date date, permission_end_date date")
    ddf = spark.createDataFrame(days, "student_id long, class_date date")
    got = {(r.student_id, r.class_date) for r in uncovered_days(ddf, pdf).collect()}
    want = {(s, d) for s, d in days
            if not any(ps == s and a <= d and (e is None or e >= d) for ps, a, e in p_rows)}
    assert got == want


def test_running_aggregate_keeps_rows_without_a_group(spark):
    from ledgerlake.operators.running import running_aggregate
    df = spark.createDataFrame([(None, 1, 5), (None, 2, 6), ("a", 1, 7)], "g string, o int, v int")
    assert {tuple(r) for r in running_aggregate(df, ["g"], ["o"], "v", "s").collect()} == {
        (None, 1, 5, 5), (None, 2, 6, 11), ("a", 1, 7, 7)}
