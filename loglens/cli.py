"""Command-line entry points for the jobs.

    python -m loglens.cli <job> --input PATH --output PATH [--checkpoint PATH] [options]

Streaming jobs run incrementally by default (process what has landed, then
stop; run again to continue from the checkpoint); ``--continuous`` keeps them
running, looking for new files and printing the report every ``--trigger``.  Durations are Spark
interval strings such as '10 seconds'.
"""

from __future__ import annotations

import argparse

from loglens.session import build_session

STREAM_JOBS = {
    "ingest": "ingest_landing",
    "traffic-counts": "traffic_counts",
    "log-archive": "log_archive",
    "window-sql": "window_sql",
    "window-graph": "window_graph",
    "word-count": "word_counts",
    "method-totals": "method_totals",
    "dedupe": "dedupe_lines",
    "event-time-status": "event_time_status_counts",
    "url-totals": "url_totals",
    "client-sessions": "client_sessions",
    "record-store": "record_store",
    "window-schemas": "window_schemas",
    "keyed-state": "keyed_state_update",
}
FEED_JOBS = {"feed-ingest": "ingest_feeds", "feed-batch-counts": "feed_batch_counts"}
BATCH_JOBS = ("company-json-sql", "line-count", "parsed-log-archive", "school-graph",
              "json-quarantine", "feed-records", "rejected-lines", "navigation-graph", "unified-log", "restore-archive")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens")
    parser.add_argument("job", choices=sorted([*STREAM_JOBS, *FEED_JOBS, *BATCH_JOBS]))
    parser.add_argument("--input", required=True,
                        help="landing folder, table folder, or feed=folder pairs separated by commas")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint")
    parser.add_argument("--batch", help="batch interval, e.g. '10 seconds'")
    parser.add_argument("--window", help="window length, e.g. '40 seconds'")
    parser.add_argument("--slide", help="window slide, e.g. '20 seconds'")
    parser.add_argument("--pause", default="30 minutes", help="longest pause within a visit")
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--continuous", action="store_true", help="run on until stopped")
    parser.add_argument("--trigger", default="10 seconds", help="time between micro-batches with --continuous")
    parser.add_argument("--strict", action="store_true", help="rejected-lines: fail on the first line that does not parse")
    parser.add_argument("--subject", default="Math")
    parser.add_argument("--show", type=int, default=20, help="rows of the report to print")
    args = parser.parse_args(argv)
    spark = build_session(f"loglens-{args.job}")

    if args.job in STREAM_JOBS or args.job in FEED_JOBS:
        from loglens.streaming import jobs
        from loglens.streaming.landing import Schedule
        if not args.checkpoint:
            parser.error("streaming jobs need --checkpoint")
        options = {}
        if args.continuous:
            options["schedule"] = Schedule(args.trigger, lambda report: report.show(args.show, truncate=False))
        if args.max_files_per_trigger:
            options["max_files_per_trigger"] = args.max_files_per_trigger
        for flag, name in (("batch", "batch"), ("window", "length"), ("slide", "slide")):
            if getattr(args, flag):
                options[name] = getattr(args, flag)
        if args.job == "client-sessions":
            options["pause"] = args.pause
        if args.job in FEED_JOBS:
            source = dict(pair.split("=", 1) for pair in args.input.split(","))
            fn = getattr(jobs, FEED_JOBS[args.job])
        else:
            source = args.input
            fn = getattr(jobs, STREAM_JOBS[args.job])
        result = fn(spark, source, args.output, args.checkpoint, **options)
    elif args.job == "company-json-sql":
        from loglens.plans.jobs import company_json_sql
        result = company_json_sql(spark, args.input, args.output)
    elif args.job == "line-count":
        from loglens.plans.jobs import text_line_count
        result = text_line_count(spark, args.input)
        result.write.mode("overwrite").parquet(args.output)
    elif args.job == "json-quarantine":
        from loglens.plans.jobs import json_log_quarantine
        result = json_log_quarantine(spark, args.input, args.output)
    elif args.job == "rejected-lines":
        from loglens.plans.jobs import reject_table
        result = reject_table(spark, args.input, args.output, args.strict)
    elif args.job == "navigation-graph":
        from loglens.plans.jobs import site_navigation_graph
        result = site_navigation_graph(spark, args.input, args.output, args.pause)
    elif args.job == "unified-log":
        from loglens.plans.jobs import unified_log_table
        result = unified_log_table(spark, args.input, args.output)
    elif args.job == "restore-archive":
        from loglens.plans.jobs import restore_records
        result = restore_records(spark, args.input, args.output)
    elif args.job == "feed-records":
        from loglens.plans.jobs import feed_event_records
        result = feed_event_records(spark, args.input, args.output)
    elif args.job == "parsed-log-archive":
        from loglens.plans.jobs import parsed_log_archive
        result = parsed_log_archive(spark, args.input, args.output)
    else:
        from loglens.operators import graph
        from loglens.plans.school import school_graph
        vertices, edges = school_graph(spark, args.input)
        graph.graph_size(vertices, edges).write.mode("overwrite").parquet(f"{args.output}/size")
        result = graph.in_neighbors(graph.triplets(vertices, edges), args.subject)
        result.write.mode("overwrite").parquet(f"{args.output}/in_neighbors")
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
