"""Command line for the streaming jobs.

    python -m cartwheel.streaming.cli ingest --source /landing/log-lines \\
        --out /shared/live --checkpoint /shared/checkpoints --every "1 minute"
    python -m cartwheel.streaming.cli kpis --source /landing/events \\
        --out /shared/live --checkpoint /shared/checkpoints --once

``--every`` keeps the query running with a processing-time trigger; ``--once``
processes everything that has arrived and stops.  Either way the checkpoint
folder records progress, so the next start resumes where this one stopped.
"""

from __future__ import annotations

import argparse

from cartwheel.streaming import ingest, live

STARTERS = {
    "ingest": ingest.start_log_ingest,
    "user_summary": live.start_user_summary,
    "funnel": live.start_funnel_users,
    "kpis": live.start_kpi_totals,
    "hourly": live.start_hourly_counts,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a streaming job.")
    parser.add_argument("job", choices=sorted(STARTERS))
    parser.add_argument("--source", required=True, help="folder where files arrive")
    parser.add_argument("--out", required=True, help="folder for published results")
    parser.add_argument("--checkpoint", required=True, help="folder for progress and state")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    when = parser.add_mutually_exclusive_group(required=True)
    when.add_argument("--every", help='processing-time trigger, e.g. "1 minute"')
    when.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    args = parser.parse_args(argv)
    from cartwheel.session import build_session
    spark = build_session()
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    queries = STARTERS[args.job](spark, args.source, args.out, args.checkpoint, trigger=trigger,
                                max_files_per_trigger=args.max_files_per_trigger)
    for query in queries if isinstance(queries, list) else [queries]:
        live.run_until_caught_up(query)
    if args.job == "kpis":
        live.live_kpi_totals(spark, args.out).show()


if __name__ == "__main__":
    main()
