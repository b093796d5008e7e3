"""Approximate statistics stay inside their stated error bounds, checked against exact answers."""

import math
import os
from collections import Counter, defaultdict

import pytest

from ledgerlake.plans import estimates


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _pd(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").toPandas()


def test_distinct_claimants_within_five_percent(spark, root):
    rep, exp = _pd(spark, root, "report"), _pd(spark, root, "expense")
    cats = dict(exp.dropna(subset=["expense_category"])[["expense_id", "expense_category"]].itertuples(index=False))
    exact = defaultdict(set)
    for e, x in rep[["employee_id", "expense_id"]].dropna().itertuples(index=False):
        if x in cats:
            exact[cats[x]].add(e)
    got = {r.expense_category: r.n_employees for r in estimates.approx_distinct_claimants_by_category_job(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v)


def test_quantiles_within_rank_band(spark, root):
    rep, emp = _pd(spark, root, "report"), _pd(spark, root, "employee")
    cc = dict(emp[["employee_id", "cost_center"]].itertuples(index=False))
    groups = defaultdict(list)
    ok = rep[rep.approve_by.notna() & rep.employee_amount_reimbursement.notna() & rep.employee_id.notna()]
    for e, v in ok[["employee_id", "employee_amount_reimbursement"]].itertuples(index=False):
        if e in cc:
            groups[cc[e]].append(v)
    got = {r.cost_center: r for r in estimates.reimbursement_quantiles_by_cost_center_job(spark, root).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals = sorted(vals)
        n = len(vals)
        assert got[key].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            value = getattr(got[key], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == value]
            assert ranks and any(lo <= r <= hi for r in ranks), (key, name, value)


def test_frequent_claimants_thresholds(spark, root):
    rep = _pd(spark, root, "report")
    n = len(rep)
    counts = Counter(int(e) for e in rep.employee_id.dropna())
    got = {r.employee_id: r for r in estimates.frequent_claimants_job(spark, root).collect()}
    for e, c in counts.items():
        if c >= 0.01 * n:
            assert e in got and abs(got[e].n_reports - c) <= 0.001 * n
        if c < 0.009 * n:
            assert e not in got
    assert all(abs(r.share - r.n_reports / n) < 1e-12 for r in got.values())
