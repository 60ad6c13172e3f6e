"""Command line for the deployable jobs, for ``spark-submit lodestar/cli.py JOB ...``.

Jobs: ``orders``, ``logs``, ``cluster``, ``people-ingest``, ``cell-put``, ``error-route``,
``staff-ingest``. Run with ``--help`` for the arguments of each.
"""

from __future__ import annotations

import argparse

from lodestar.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lodestar")
    jobs = parser.add_subparsers(dest="job", required=True)
    p = jobs.add_parser("orders", help="September buyers without a forecast")
    p.add_argument("views"), p.add_argument("orders"), p.add_argument("output"), p.add_argument("quarantine")
    p = jobs.add_parser("logs", help="requests and bytes per (ip, user, request)")
    p.add_argument("log"), p.add_argument("output")
    p = jobs.add_parser("cluster", help="daily metric vector per storage monitor")
    p.add_argument("index"), p.add_argument("output"), p.add_argument("--format", default="json")
    p = jobs.add_parser("people-ingest", help="tokens of a text file upserted as people")
    p.add_argument("people"), p.add_argument("file"), p.add_argument("output"), p.add_argument("export")
    p = jobs.add_parser("cell-put", help="tokens of a text file put as cells")
    p.add_argument("table"), p.add_argument("family"), p.add_argument("file"), p.add_argument("--row-key", default="1")
    p = jobs.add_parser("error-route", help="stream application errors into an index")
    p.add_argument("source"), p.add_argument("checkpoint"), p.add_argument("index"), p.add_argument("quarantine")
    p.add_argument("--format", default="parquet")
    p = jobs.add_parser("staff-ingest", help="stream staff messages into the employee table")
    p.add_argument("brokers"), p.add_argument("topics"), p.add_argument("checkpoint"), p.add_argument("table")
    p.add_argument("--batch-seconds", type=int, default=1)
    return parser


def main(argv: list[str] | None = None) -> None:
    """Parse the job name and its arguments, build a session and run the job."""
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"lodestar-{args.job}")
    if args.job == "orders":
        from lodestar.plans.commerce import run_order_job

        run_order_job(spark, args.views, args.orders, args.output, args.quarantine)
    elif args.job == "logs":
        from lodestar.plans.logs import run_log_job

        run_log_job(spark, args.log, args.output)
    elif args.job == "cluster":
        from lodestar.plans.cluster import run_cluster_job

        series, count = run_cluster_job(spark, args.index, args.format)
        series.write.mode("errorifexists").parquet(args.output)
        count.show()
    elif args.job == "people-ingest":
        from lodestar.plans.pipetext import run_token_people_ingest

        run_token_people_ingest(spark, args.people, args.file, args.output, args.export)
    elif args.job == "cell-put":
        from lodestar.plans.pipetext import run_token_cell_put

        run_token_cell_put(spark, args.table, args.family, args.file, args.row_key)
    elif args.job == "error-route":
        from lodestar.plans.bus import run_error_route

        run_error_route(spark, args.source, args.checkpoint, args.index, args.quarantine, args.format).awaitTermination()
    elif args.job == "staff-ingest":
        from lodestar.plans.bus import run_staff_ingest

        run_staff_ingest(spark, args.brokers, args.topics, args.checkpoint, args.table,
                         args.batch_seconds).awaitTermination()


if __name__ == "__main__":
    main()
