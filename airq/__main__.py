"""Jobs from the command line: ``python -m airq JOB ...``, or through ``spark-submit``."""

from __future__ import annotations

import argparse

from airq.plans.batch import run_batch_reports
from airq.plans.indicators import run_indicator_files
from airq.plans.lake import compact_lake
from airq.session import build_session, scratch_dir
from airq.sources.files import read_lake, read_wide_csv
from airq.sources.split_csv import read_split_csv
from airq.streaming.ingest import kafka_stream, message_stream, run_fanout


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="airq", description="Air-quality jobs on Spark. Reports and indicators replace earlier ones; other output folders must not exist yet.")
    parser.add_argument("--master", help="Spark master, if spark-submit doesn't set it")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, says in (
        ("reports", "five CSV reports from a headered CSV export"),
        ("indicators", "three indicators from text files of CSV and JSON lines"),
        ("compact", "an event lake rewritten in fewer files, without repeats"),
    ):
        job = jobs.add_parser(name, help=says)
        job.add_argument("input")
        job.add_argument("output")
        if name == "reports":
            job.add_argument("--split", action="store_true", help="let many tasks read each file; its lines must end with a line feed")
    stream = jobs.add_parser("stream", help="running averages, exceedances and the event lake from a topic")
    stream.add_argument("root", help="folder for results and checkpoints; an earlier one is resumed")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--folder", help="folder of Parquet message files")
    stream.add_argument("--topic", default="airq.readings.v1")
    stream.add_argument("--starting-offsets", default="latest", choices=("latest", "earliest"))
    stream.add_argument("--interval", default="10 seconds")
    stream.add_argument("--once", action="store_true", help="stop when all messages present are read")
    stream.add_argument("--no-lake", action="store_true", help="don't write the event lake")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = arguments().parse_args(argv)
    spark = build_session("airq", master=args.master)
    if args.job == "reports":
        run_batch_reports((read_split_csv if args.split else read_wide_csv)(spark, args.input), args.output, scratch_dir(spark, "reports"))
    elif args.job == "indicators":
        for name, run in run_indicator_files(spark, args.input, args.output).items():
            print(name, *(f"{reason}={rows}" for reason, rows in run.counters.items()))
    elif args.job == "compact":
        compact_lake(read_lake(spark, args.input), args.output)
    else:
        def messages():
            if args.servers:
                return kafka_stream(spark, args.servers, args.topic, args.starting_offsets)
            return message_stream(spark, args.folder)

        run_fanout(spark, messages, args.root, args.once, args.interval, write_lake=not args.no_lake)


if __name__ == "__main__":
    main()
