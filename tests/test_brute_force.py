"""Queries without equivalent SQL, against plain-Python versions over the
same tables."""

import json
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlight.plans import requests, stat_files
from table_rows import assert_same_rows, data
from request_rules import check
from stat_file_rules import records

CENT = Decimal("0.01")


def _half_up(num, den):
    if num is None or den in (None, 0):
        return None
    return float((Decimal(num) / Decimal(den)).quantize(CENT, ROUND_HALF_UP))


def _tier(rev, high, medium):
    if rev is not None and rev >= high:
        return "High Performer"
    if rev is not None and rev >= medium:
        return "Medium Performer"
    return "Low Performer"


ACTIONS = {"High Performer": "Increase inventory and marketing",
           "Medium Performer": "Hold stock levels and monitor",
           "Low Performer": "Review pricing or discontinue"}


def _hand_off_records(folder):
    table = pq.read_table(f"{data(folder)}/stat_files.parquet").to_pylist()
    files = {}
    for row in table:
        recs = records(row["content"])
        if recs is not None:
            files[row["file_id"]] = recs
    return files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_product_stats(spark, folder):
    acc = defaultdict(lambda: [None, None, None, set()])
    for fid, recs in _hand_off_records(folder).items():
        for product, rev, qty, cnt, _avg in recs:
            a = acc[product]
            a[0] = rev if a[0] is None else (a[0] + rev if rev is not None else a[0])
            a[1] = qty if a[1] is None else (a[1] + qty if qty is not None else a[1])
            a[2] = cnt if a[2] is None else (a[2] + cnt if cnt is not None else a[2])
            a[3].add(fid)
    expected = [(p, rev, qty, cnt, _half_up(qty, cnt), len(files))
                for p, (rev, qty, cnt, files) in acc.items()]
    assert_same_rows(stat_files.merge_product_stats(spark, data(folder)).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_tiers_and_file_reports(spark, folder):
    high, medium = Decimal("1000000.00"), Decimal("200000.00")
    files = _hand_off_records(folder)
    tiers, reports = [], []
    for fid, recs in files.items():
        total = Decimal("0.00")
        counts = defaultdict(int)
        best = None
        for n, (product, rev, _q, _c, _a) in enumerate(recs):
            cat = _tier(rev, high, medium)
            tiers.append((fid, n + 1, product, rev, cat, ACTIONS[cat]))
            counts[cat] += 1
            if rev is not None:
                total += rev
                key = (-rev, product is not None, product or "")
                if best is None or key < best[0]:
                    best = (key, product, rev)
        avg = None if not recs else Decimal(
            (total / len(recs)).quantize(CENT, ROUND_HALF_UP))
        best_cat = _tier(best[2], high, medium) if best else None
        reports.append((fid, len(recs), total, avg, counts["High Performer"],
                        counts["Medium Performer"], counts["Low Performer"],
                        best[1] if best else None, best[2] if best else None,
                        best_cat, ACTIONS[best_cat] if best else None))
    assert_same_rows(stat_files.stat_record_tiers(spark, data(folder)).collect(), tiers)
    assert_same_rows(stat_files.sales_analysis_job(spark, data(folder)).collect(), reports)


def _requests_and_log(folder):
    reqs = {r["request_id"]: r for r in pq.read_table(f"{data(folder)}/gen_requests.parquet").to_pylist()}
    latest = {}
    for r in pq.read_table(f"{data(folder)}/model_outputs.parquet").to_pylist():
        if r["request_id"] not in latest or r["attempt"] > latest[r["request_id"]]["attempt"]:
            latest[r["request_id"]] = r
    return reqs, latest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unanswered_and_log_responses(spark, folder):
    reqs, latest = _requests_and_log(folder)
    unanswered, rebuilt = [], []
    for rid, r in reqs.items():
        error, _prompt = check(r["body"])
        if error is None and rid not in latest:
            unanswered.append((rid, r["received_at"]))
        if error is not None:
            rebuilt.append((rid, error, None, None))
        elif rid in latest:
            comps = latest[rid]["completions"]
            if comps:
                rebuilt.append((rid, None, comps[0], latest[rid]["model"]))
            else:
                rebuilt.append((rid, "No completion returned", None, latest[rid]["model"]))
    assert_same_rows(requests.unanswered_requests(spark, data(folder)).collect(), unanswered)
    got = requests.responses_from_model_log(spark, data(folder)).collect()
    for row in got:
        body = json.loads(row.response)
        assert body == ({"error": row.error} if row.error else {"result": row.result})
    assert_same_rows([tuple(r)[:4] for r in got], [
        (rid, e, res, model if e is None or e == "No completion returned" else None)
        for rid, e, res, model in rebuilt])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_answer_job(spark, folder):
    reqs, _ = _requests_and_log(folder)
    expected = []
    for rid, r in reqs.items():
        error, prompt = check(r["body"])
        result = None if error else " ".join(prompt.split(" ")[:8])
        expected.append((rid, error, result))
    got = requests.answer_requests_job(spark, data(folder)).collect()
    assert_same_rows([tuple(r)[:3] for r in got], expected)
    for row in got:
        assert json.loads(row.response) == ({"error": row.error} if row.error else {"result": row.result})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resumed_answers(spark, folder):
    reqs, latest = _requests_and_log(folder)
    expected = []
    for rid, r in reqs.items():
        error, prompt = check(r["body"])
        if error:
            expected.append((rid, "refused", error, None))
        elif rid not in latest:
            expected.append((rid, "model", None, " ".join(prompt.split(" ")[:8])))
        elif latest[rid]["completions"]:
            expected.append((rid, "log", None, latest[rid]["completions"][0]))
        else:
            expected.append((rid, "log", "No completion returned", None))
    got = requests.resume_answers_job(spark, data(folder)).collect()
    assert_same_rows([tuple(r)[:4] for r in got], expected)
    for row in got:
        assert json.loads(row.response) == ({"error": row.error} if row.error else {"result": row.result})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tier_moves(spark, folder):
    written = {r["file_id"]: r["written_at"]
               for r in pq.read_table(f"{data(folder)}/stat_files.parquet").to_pylist()}
    history = defaultdict(dict)
    files = _hand_off_records(folder)
    for fid in sorted(files, key=lambda f: (written[f], f)):
        for product, rev, *_ in files[fid]:
            old = history[product].get(fid)
            history[product][fid] = old if rev is None else rev + (old or 0)
    expected = []
    for product, totals in history.items():
        steps = [(fid, rev, _tier(rev, 1_000_000, 200_000)) for fid, rev in totals.items()]
        for (f0, r0, c0), (f1, r1, c1) in zip(steps, steps[1:]):
            if c0 != c1:
                change = None if r0 is None or r1 is None else r1 - r0
                expected.append((product, f1, c1, ACTIONS[c1], f0, c0, change))
    assert_same_rows(stat_files.tier_moves(spark, data(folder)).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_format_responses(spark, folder):
    expected = []
    for r in pq.read_table(f"{data(folder)}/model_outputs.parquet").to_pylist():
        comps = r["completions"]
        body = {"result": comps[0]} if comps else {"error": "No completion returned"}
        expected.append((r["request_id"], r["attempt"], json.dumps(body, sort_keys=True)))
    got = [(r.request_id, r.attempt, json.dumps(json.loads(r.response), sort_keys=True))
           for r in requests.format_responses(spark, data(folder)).collect()]
    assert_same_rows(got, expected)


def _report_from_stats(stats, high, medium):
    """The nested report, built in Python from per-product statistics rows
    (product, total_revenue, total_quantity, transaction_count, avg_quantity)."""
    counts = {name: 0 for name in ACTIONS}
    total, best = Decimal("0.00"), None
    for product, rev, qty, cnt, avg in stats:
        cat = _tier(rev, high, medium)
        counts[cat] += 1
        if rev is None:
            continue
        total += rev
        key = (-rev, product is not None, product or "")
        if best is None or key < best[0]:
            best = (key, (product, rev, qty, cnt, avg, cat, ACTIONS[cat]))
    n = len(stats)
    avg_rev = None if n == 0 else (total / n).quantize(CENT, ROUND_HALF_UP)
    return (n, total, avg_rev, counts), (best[1] if best else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_report_job(spark, folder, tmp_dir):
    from ledgerlight.plans import purchases, sales
    from table_rows import sql_rows
    stats = sql_rows(data(folder), purchases.SALES_STATS_JOB_SQL)
    (n, total, avg_rev, counts), best = _report_from_stats(
        stats, Decimal("20000.00"), Decimal("2000.00"))
    report = purchases.sales_report_job(spark, data(folder)).collect()
    assert len(report) == 1
    summary, got_best = report[0].summary, report[0].best_performer
    assert (summary.total_products, summary.total_revenue, summary.avg_revenue_per_product) == (
        n, total, avg_rev)
    assert summary.category_distribution == counts
    assert_same_rows([tuple(got_best)] if got_best else [], [best] if best else [])

    out = f"{tmp_dir}/report_job"
    sales.sales_report_job(spark, f"{data(folder)}/purchases.parquet", out,
                           Decimal("20000.00"), Decimal("2000.00")).collect()
    written = spark.read.json(f"{out}/product_stats").select(
        "product", "total_revenue", "total_quantity", "transaction_count", "avg_quantity")
    assert written.count() == len(stats)
    lines = [json.loads(t.value) for t in spark.read.text(f"{out}/report").collect()]
    assert len(lines) == 1 and set(lines[0]) == {"summary", "best_performer"}
