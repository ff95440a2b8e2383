"""Streaming jobs: stopped and resumed on one checkpoint, they end where the
batch queries do."""

import os

import pyarrow.parquet as pq
import pytest
from ledgerlight.plans import purchases, requests
from ledgerlight.streaming.resends import current_unanswered, unanswered_request_stream
from table_rows import assert_same_rows, data
from request_rules import check


def _split(table_file, out_dir, parts):
    """Cut one table file into `parts` files, in row order, as if appended."""
    t = pq.read_table(table_file)
    size = -(-t.num_rows // parts)
    paths = []
    for n in range(parts):
        piece = t.slice(n * size, size)
        path = f"{out_dir}/part-{n:03d}.parquet"
        paths.append((path, piece))
    return paths


def _drain_in_two_runs(start_query, tmp_dir, table, parts=4):
    src = f"{tmp_dir}/src"
    os.makedirs(src)
    pieces = _split(f"{data('odd')}/{table}.parquet", src, parts)
    half = parts // 2
    for path, piece in pieces[:half]:
        pq.write_table(piece, path)
    start_query(src).awaitTermination()
    for path, piece in pieces[half:]:
        pq.write_table(piece, path)
    start_query(src).awaitTermination()
    start_query(src).awaitTermination()


def test_unanswered_stream_follows_log(spark, tmp_dir):
    req_dir, log_dir = f"{tmp_dir}/requests", f"{tmp_dir}/log"
    out, ck = f"{tmp_dir}/out", f"{tmp_dir}/ck"
    os.makedirs(req_dir)
    os.makedirs(log_dir)
    reqs = _split(f"{data('odd')}/gen_requests.parquet", req_dir, 2)
    logs = _split(f"{data('odd')}/model_outputs.parquet", log_dir, 2)

    def run():
        unanswered_request_stream(spark, req_dir, log_dir, out, ck).awaitTermination()

    # requests first, no log yet: every valid request is waiting
    pq.write_table(reqs[0][1], reqs[0][0])
    run()
    first = reqs[0][1].to_pylist()
    waiting = {(r["request_id"], r["received_at"]) for r in first if check(r["body"])[0] is None}
    assert_same_rows(current_unanswered(spark, out).collect(), list(waiting))
    # the rest of the requests and the log arrive over two more runs
    for path, piece in [reqs[1], logs[0]]:
        pq.write_table(piece, path)
    run()
    pq.write_table(logs[1][1], logs[1][0])
    run()
    run()
    assert_same_rows(current_unanswered(spark, out).collect(),
                     requests.unanswered_requests(spark, data("odd")).collect())
