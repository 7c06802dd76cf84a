"""Command line: list the queries, run one over a folder of tables, or start a live job.

    python -m apptally list
    python -m apptally run top_countries --data /data/installs --param k=10 --show 20
    python -m apptally run stats_documents --data /data/installs --out /data/out/docs
    python -m apptally live ranked --kafka broker:9092 --stores /data/stores --checkpoint /data/ck
    python -m apptally live lifetime --kafka broker:9092 --stores /data/lifetime --checkpoint /data/ck3
    python -m apptally follow com.example.app --changes /data/changes --out /data/feed --checkpoint /data/ck2

With ``--changes`` the ranked job also writes the change table that ``follow``
reads, and with ``--follow`` it serves a first subscriber itself.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from apptally.plans import catalog
from apptally.session import build_session
from apptally.sources.messages import TOPIC, file_messages, kafka_messages
from apptally.streaming import changes, lifetime, live


def _param(text: str) -> tuple[str, object]:
    key, _, value = text.partition("=")
    try:
        return key, json.loads(value)
    except ValueError:
        return key, value


def _start_live(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """One of the live jobs over a Kafka topic or a folder of landed broker records."""
    messages = kafka_messages(spark, args.kafka, args.topic) if args.kafka else file_messages(spark, args.folder)
    if args.job == "lifetime":
        return lifetime.start_lifetime_install_stream(spark, messages, args.stores, args.checkpoint, available_now=args.once)
    options = {"allowance": args.allowance, "available_now": args.once}
    if args.job == "uncut":
        return live.start_uncut_install_stream(spark, messages, args.stores, args.checkpoint, **options)
    return live.start_ranked_install_stream(spark, messages, args.stores, args.checkpoint,
                                            reset=args.reset, changes=args.changes, **options)


def _live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a live job, and with ``--follow`` a subscriber beside it, until either ends."""
    running = _start_live(spark, args)
    if args.once or not args.follow:
        running.awaitTermination()
    if args.follow:
        follower = changes.start_subscription(spark, args.changes, args.follow, args.feed, f"{args.checkpoint}/follow={args.follow}",
                                              available_now=args.once)
        if args.once:
            follower.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="apptally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name", choices=catalog.names())
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--param", action="append", default=[], help="name=value (JSON value)")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    job = sub.add_parser("live", help="start a live job that keeps the stats stores up to date")
    job.add_argument("job", choices=("ranked", "uncut", "lifetime"))
    source = job.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the broker")
    source.add_argument("--folder", help="folder of landed broker records (Parquet)")
    job.add_argument("--topic", default=TOPIC)
    job.add_argument("--stores", required=True, help="folder of the stats stores")
    job.add_argument("--allowance", type=float, default=live.DEFAULT_ALLOWANCE,
                     help="seconds a record may be late")
    job.add_argument("--reset", action="store_true", help="ranked: start with empty stores instead of resuming")
    job.add_argument("--changes", help="ranked: folder of the change table to write")
    job.add_argument("--follow", metavar="APP", help="ranked: also send this app's documents and changes to --feed")
    job.add_argument("--feed", help="folder for the envelopes of --follow")
    follow = sub.add_parser("follow", help="write one app's stored documents, then each change, as envelopes")
    follow.add_argument("app")
    follow.add_argument("--changes", required=True, help="folder of the change table")
    follow.add_argument("--out", required=True, help="folder for the envelopes")
    for p in (job, follow):
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="stop once all present input is processed")
    for p in (run, job, follow):
        p.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)
    if args.command == "live" and (args.changes or args.follow) and args.job != "ranked":
        parser.error("only the ranked job writes a change table")
    if args.command == "live" and args.follow and not (args.changes and args.feed):
        parser.error("--follow needs --changes and --feed")

    if args.command == "list":
        for name in catalog.names():
            doc = (catalog.get(name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    if args.command == "live":
        _live(spark, args)
        return
    if args.command == "follow":
        changes.start_subscription(spark, args.changes, args.app, args.out, args.checkpoint,
                                   available_now=args.once).awaitTermination()
        return
    df = catalog.run(spark, args.name, args.data, **dict(_param(p) for p in args.param))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
