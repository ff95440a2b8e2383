"""Command-line launcher for the whole jobs, for use with spark-submit.

    spark-submit --py-files ledgerlight.zip ledgerlight/jobs.py \\
        sales-stats --purchases /data/purchases --out /shared/stats

Each subcommand reads its input paths, writes its outputs under --out and
prints the output folder. Cluster settings (executors, shuffle partitions,
spark.checkpoint.dir) come from spark-submit as usual.
"""

from __future__ import annotations

import argparse
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerlight.operators.models import FirstWordsModel, TransformersModel, VllmModel
from ledgerlight.plans import answers, sales
from ledgerlight.plans.daily_stats import refresh_daily_stats
from ledgerlight.sources.tables import read_purchases
from ledgerlight.streaming.answers import answer_request_stream
from ledgerlight.streaming.overdue import LIMIT_SECONDS, overdue_request_stream
from ledgerlight.streaming.resends import unanswered_request_stream
from ledgerlight.streaming.stats import product_stats_stream


def _backend(args):
    if args.backend == "vllm":
        return VllmModel(args.model, trust_remote_code=args.trust_remote_code)
    if args.backend == "transformers":
        return TransformersModel(args.model, trust_remote_code=args.trust_remote_code)
    return FirstWordsModel()


def _generation_options(args) -> dict:
    return {"temperature": args.temperature, "max_tokens": args.max_tokens, "seed": args.seed,
            "batch_size": args.batch_size, "partitions": args.partitions,
            "gpus_per_task": args.gpus_per_task}


def _add_model_options(p):
    p.add_argument("--backend", choices=["vllm", "transformers", "first-words"], default="vllm",
                   help="first-words is the deterministic test model")
    p.add_argument("--model", default="Qwen/Qwen2-0.5B-Instruct",
                   help="hub name or a folder on shared storage")
    p.add_argument("--trust-remote-code", action="store_true")
    p.add_argument("--temperature", type=float, default=0.7)
    p.add_argument("--max-tokens", type=int, default=100)
    p.add_argument("--seed", type=int, default=None)
    p.add_argument("--batch-size", type=int, default=64)
    p.add_argument("--partitions", type=int, default=None,
                   help="spread the model step over this many tasks")
    p.add_argument("--gpus-per-task", type=float, default=None)


def _add_stream_options(p):
    p.add_argument("--checkpoint", required=True, help="folder on shared storage")
    p.add_argument("--continuous", action="store_true",
                   help="keep running; by default drain what is there and stop")


def _utc(text: str) -> datetime:
    """A time in ISO format; without an offset it is UTC."""
    time = datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="ledgerlight.jobs", description=__doc__.split("\n")[0])
    sub = top.add_subparsers(dest="job", required=True)

    p = sub.add_parser("sales-stats", help="per-product statistics of purchases, as JSON")
    p.add_argument("--purchases", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("sales-report", help="statistics and the nested report, as JSON")
    p.add_argument("--purchases", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--high", type=Decimal, required=True, help="revenue of a High performer")
    p.add_argument("--medium", type=Decimal, required=True, help="revenue of a Medium performer")

    p = sub.add_parser("sales-analysis", help="tiers and reports from written statistics")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--stats", help="folder that sales-stats wrote")
    source.add_argument("--stats-array", help="file that holds one JSON array of statistics")
    source.add_argument("--stat-files", help="table with one hand-off file per row")
    p.add_argument("--out", required=True)
    p.add_argument("--high", type=Decimal, required=True)
    p.add_argument("--medium", type=Decimal, required=True)

    p = sub.add_parser("complete-revenue", help="purchases with missing revenue estimated")
    p.add_argument("--purchases", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("refresh-daily-stats", help="bring stored daily statistics up to date after a load")
    p.add_argument("--purchases", required=True, help="all purchases up to now")
    p.add_argument("--out", required=True, help="the stored statistics; made by the first run")
    p.add_argument("--since", type=_utc, help="the load is what has loaded_at from this time on; by default all")

    p = sub.add_parser("resume-answers", help="finish an interrupted answering run from the service's log")
    p.add_argument("--requests", required=True)
    p.add_argument("--outputs", required=True, help="the log of the model service")
    p.add_argument("--out", required=True)
    _add_model_options(p)

    p = sub.add_parser("answer-requests", help="one JSON response per request")
    p.add_argument("--requests", required=True)
    p.add_argument("--out", required=True)
    _add_model_options(p)

    p = sub.add_parser("answer-stream", help="answer requests as their files arrive")
    p.add_argument("--requests-dir", required=True)
    p.add_argument("--out", required=True)
    _add_model_options(p)
    _add_stream_options(p)

    p = sub.add_parser("stats-stream", help="running per-product statistics")
    p.add_argument("--purchases-dir", required=True)
    p.add_argument("--out", required=True)
    _add_stream_options(p)

    p = sub.add_parser("unanswered-stream", help="valid requests without a log row")
    p.add_argument("--requests-dir", required=True)
    p.add_argument("--outputs-dir", required=True)
    p.add_argument("--out", required=True)
    _add_stream_options(p)

    p = sub.add_parser("overdue-stream", help="alerts for valid requests without an answer in time")
    p.add_argument("--requests-dir", required=True)
    p.add_argument("--outputs-dir", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--limit-seconds", type=int, default=LIMIT_SECONDS)
    _add_stream_options(p)
    return top


def main(argv=None, spark: SparkSession | None = None) -> str:
    """Run one job; returns the output folder."""
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"ledgerlight {args.job}").getOrCreate()
    if args.job == "sales-stats":
        sales.sales_stats_job(spark, args.purchases, args.out)
    elif args.job == "sales-report":
        sales.sales_report_job(spark, args.purchases, args.out, args.high, args.medium)
    elif args.job == "sales-analysis" and not args.stat_files:
        sales.stats_analysis_job(spark, args.stats or args.stats_array, args.out, args.high,
                                 args.medium, array_file=bool(args.stats_array))
    elif args.job == "sales-analysis":
        sales.sales_analysis_job(spark, args.stat_files, args.out, args.high, args.medium)
    elif args.job == "complete-revenue":
        sales.complete_revenue_job(spark, args.purchases, args.out)
    elif args.job == "refresh-daily-stats":
        refresh_daily_stats(read_purchases(spark, args.purchases), args.out, args.since)
    elif args.job == "resume-answers":
        answers.resume_answers_job(spark, args.requests, args.outputs, args.out, _backend(args),
                                   **_generation_options(args))
    elif args.job == "answer-requests":
        answers.answer_requests_job(spark, args.requests, args.out, _backend(args),
                                    **_generation_options(args))
    else:
        once = not args.continuous
        if args.job == "answer-stream":
            q = answer_request_stream(spark, args.requests_dir, args.out, args.checkpoint,
                                      _backend(args), available_now=once,
                                      **_generation_options(args))
        elif args.job == "stats-stream":
            q = product_stats_stream(spark, args.purchases_dir, args.out, args.checkpoint,
                                     available_now=once)
        elif args.job == "overdue-stream":
            q = overdue_request_stream(spark, args.requests_dir, args.outputs_dir, args.out,
                                       args.checkpoint, args.limit_seconds, available_now=once)
        else:
            q = unanswered_request_stream(spark, args.requests_dir, args.outputs_dir, args.out,
                                          args.checkpoint, available_now=once)
        q.awaitTermination()
    print(args.out)
    return args.out


if __name__ == "__main__":
    main()
