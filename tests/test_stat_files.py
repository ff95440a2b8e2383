"""Hand-off statistics files: layouts, damage, and the jobs built on them."""

from collections import Counter
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest

from ledgerlight.operators.stats import merge_product_stats
from ledgerlight.plans import stat_files as plans
from ledgerlight.plans.sales import sales_analysis_job
from ledgerlight.sources import stat_files
from ledgerlight.sources.stat_files import read_product_stats, stat_file_rejects
from ledgerlight.sources.tables import table_path
from table_rows import assert_same_rows, data
from stat_file_rules import records

# Made-up hand-off files: each layout, and each kind of damage.
FILES = [
    (1, '[\n {"product": "a", "total_revenue": 10.005, "total_quantity": 3, '
        '"transaction_count": 2, "avg_quantity": 1.5}\n]'),
    (2, '{"product": "a", "total_revenue": 1, "total_quantity": 1, "transaction_count": 1}\r\n'
        '\r\n{"avg_quantity": 2.0, "product": null, "extra": [1]}\n\n'),
    (3, ""), (4, "  \n "), (5, None), (6, "[]"),
    (7, '[{"product": "a", "total_revenue": 1.0}'),
    (8, '{"product": "a"}\nnot json\n'),
    (9, '[{"product": "a", "total_quantity": "800"}]'),
    (10, "<html><body><h1>502 Bad Gateway</h1></body></html>\n"),
    (11, '[{"product": "a", "total_quantity": 1.5}]'),
    (12, '[{"product": 5}]'),
    (13, '[1, 2]'),
    (14, '{"product": "a"} trailing'),
    (15, '[{"product": "a", "product": "b"}]'),
    (16, '{"product": "x", "total_revenue": -2.5}\n{"product": "x", "total_revenue": 7}'),
    (17, '[{"product": "a", "total_quantity": 3.0, "transaction_count": 3e0}]'),
    (18, '[{"product": "a", "total_quantity": 25e-1}]'),
]


def _files(spark, rows):
    return spark.createDataFrame(
        [(i, f"/handoff/{i}.json", None, c) for i, c in rows],
        "file_id long, path string, written_at timestamp, content string")


def _expected(rows):
    recs, rejects = [], []
    for fid, content in rows:
        got = records(content)
        if got is None:
            rejects.append(fid)
        else:
            recs += [(fid, n + 1, *r) for n, r in enumerate(got)]
    return recs, rejects


def test_layouts_and_damage(spark):
    files = _files(spark, FILES)
    recs, rejects = _expected(FILES)
    assert sorted(rejects) == [5, 7, 8, 9, 10, 11, 12, 13, 14, 15, 18]
    assert_same_rows(read_product_stats(files).collect(), recs)
    assert sorted(r.file_id for r in stat_file_rejects(files).collect()) == rejects
    first = [r for r in read_product_stats(files).collect() if r.file_id == 1][0]
    assert first.total_revenue == D("10.01")


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_against_python_rules(spark, folder):
    table = pq.read_table(f"{data(folder)}/stat_files.parquet").to_pylist()
    recs, rejects = _expected([(r["file_id"], r["content"]) for r in table])
    assert_same_rows(plans.read_product_stats(spark, data(folder)).collect(), recs)
    got = plans.stat_file_rejects(spark, data(folder)).collect()
    assert sorted(r.file_id for r in got) == sorted(rejects)
    assert len(got) + len({r[0] for r in recs} | {r["file_id"] for r in table
                                                    if records(r["content"]) == []}) == len(table)


def test_merge(spark):
    merged = {r.product: r for r in merge_product_stats(read_product_stats(_files(spark, FILES))).collect()}
    a = merged["a"]
    assert (a.total_revenue, a.total_quantity, a.transaction_count, a.file_count) == (D("11.01"), 7, 6, 3)
    assert a.avg_quantity == 1.17
    x = merged["x"]
    assert (x.total_revenue, x.total_quantity, x.avg_quantity, x.file_count) == (D("4.50"), None, None, 1)
    assert merged[None].file_count == 1


def test_analysis_job(spark, tmp_dir):
    src = f"{tmp_dir}/src"
    _files(spark, FILES).write.parquet(table_path(src, "stat_files"))
    out = f"{tmp_dir}/out"
    reports = {r.file_id: r for r in sales_analysis_job(
        spark, table_path(src, "stat_files"), out, D("5"), D("1.00")).collect()}
    assert sorted(reports) == [1, 2, 3, 4, 6, 16, 17]
    assert reports[3].total_products == 0 and reports[3].total_revenue == D("0.00")
    assert reports[3].avg_revenue_per_product is None and reports[3].best_product is None
    r16 = reports[16]
    assert (r16.total_products, r16.total_revenue, r16.high_count, r16.low_count) == (2, D("4.50"), 1, 1)
    assert (r16.best_product, r16.best_revenue, r16.best_category) == ("x", D("7.00"), "High Performer")
    r2 = reports[2]
    assert (r2.total_products, r2.best_product, r2.medium_count, r2.low_count) == (2, "a", 1, 1)
    rejects = spark.read.json(f"{out}/rejects").collect()
    assert sorted(r.file_id for r in rejects) == [5, 7, 8, 9, 10, 11, 12, 13, 14, 15, 18]
    assert spark.read.json(f"{out}/records").count() == 6


@pytest.mark.parametrize("layout", ["lines", "array"])
def test_large_file_is_checked_whole_after_spreading(spark, layout):
    # made-up files: 5,000 good records each; file 2 has one bad record near its end
    good = [f'{{"product": "p{n}", "total_revenue": {n}.25, "total_quantity": {n}}}'
            for n in range(5000)]
    bad = good[:4990] + ['{"product": "p4990", "total_quantity": "many"}'] + good[4991:]

    def text(recs):
        return "\n".join(recs) if layout == "lines" else "[" + ",\n".join(recs) + "]"

    files = _files(spark, [(1, text(good)), (2, text(bad)), (3, text(good[:3]))])
    got = read_product_stats(files)
    assert got.count() == 5003
    assert sorted(r.file_id for r in got.select("file_id").distinct().collect()) == [1, 3]
    assert got.where("file_id = 1 and record_no = 4991").first().product == "p4990"
    assert [r.file_id for r in stat_file_rejects(files).collect()] == [2]


def test_record_checks_run_after_the_spreading_shuffle(spark):
    plan = stat_file_rejects(_files(spark, FILES))._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    spreads = [n for n, line in enumerate(lines) if "REPARTITION_BY_COL" in line]
    assert len(spreads) == 1
    # the check and the partial per-file aggregate are above the spreading shuffle
    checks = [n for n, line in enumerate(lines) if "try_parse_json" in line or "partial_max" in line]
    assert checks and max(checks) < spreads[0]


@pytest.mark.parametrize("query", [plans.tier_moves, plans.sales_analysis_job, plans.merge_product_stats, plans.stat_file_rejects])
def test_each_file_is_cut_once(spark, monkeypatch, tmp_dir, query):
    cut = stat_files._cut

    def noting(batches):
        def noted():
            for batch in batches:
                for file_id in batch["file_id"].to_pylist():
                    with open(f"{tmp_dir}/cuts", "a") as log:
                        log.write(f"{file_id}\n")
                yield batch
        return cut(noted())

    monkeypatch.setattr(stat_files, "_cut", noting)
    query(spark, data("odd")).collect()
    cuts = Counter(open(f"{tmp_dir}/cuts").read().split())
    assert len(cuts) == spark.read.parquet(f"{data('odd')}/stat_files.parquet").count() and set(cuts.values()) == {1}


def test_analysis_job_reports_large_file(spark, tmp_dir):
    # made-up file of 5,000 records, plus one damaged file and one empty file
    recs = [f'{{"product": "p{n:04d}", "total_revenue": {n}.50}}' for n in range(5000)]
    src = f"{tmp_dir}/src"
    _files(spark, [(1, "\n".join(recs)), (2, recs[0] + "\nbroken"), (3, "")]).write.parquet(
        table_path(src, "stat_files"))
    reports = {r.file_id: r for r in sales_analysis_job(
        spark, table_path(src, "stat_files"), f"{tmp_dir}/out", D("4000"), D("1000")).collect()}
    assert sorted(reports) == [1, 3]
    r = reports[1]
    total = sum(D(f"{n}.50") for n in range(5000))
    assert (r.total_products, r.total_revenue, r.high_count, r.medium_count, r.low_count) == (
        5000, total, 1000, 3000, 1000)
    assert r.avg_revenue_per_product == D("2500.00")
    assert (r.best_product, r.best_revenue, r.best_category) == ("p4999", D("4999.50"), "High Performer")
    assert reports[3].total_products == 0 and reports[3].best_product is None


def test_numbers_too_large_for_their_column_refuse_the_file(spark):
    record = '{"product": "a", "total_revenue": %s, "total_quantity": %s, "transaction_count": 1, "avg_quantity": 1.5}'
    files = [(1, record % ("5.25", "3")), (2, record % ("5.25", "12345678901234567890")), (3, record % ("1.2e29", "3")),
             (4, f"[{record % ('1', '2')}, {record % ('2', '3')} ]\n"), (5, f"[{record % ('1', '2')}] x"), (6, f"[{record % ('1', '2')},]")]
    table = spark.createDataFrame(files, "file_id long, content string")
    assert sorted(r.file_id for r in read_product_stats(table).collect()) == [1, 4, 4]
