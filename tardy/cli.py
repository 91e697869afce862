"""Command-line entry points for ``spark-submit`` or ``python -m tardy.cli``.

    ingest       landed snapshot files -> update log (+ quarantine)
    delays       update log + registry -> stop delays, JSON result log
    serve        delivered frames, or the result log of ``delays`` -> latest
                 stops, leaderboard, heat grid, coverage, history
    board        update log + registry -> all of the above in one continuous job

Each command runs as a batch job by default; ``--stream`` runs it as a
continuous job (``--interval`` between micro-batches), resuming from its
checkpoint after a restart; ``--stream --once`` processes what has landed
since the last run and stops.
"""

from __future__ import annotations

import argparse

from tardy.operators.grid import DEFAULT_MAX_INTENSITY, DEFAULT_ZOOM
from tardy.schemas import FRAMES_SCHEMA, RESULT_LOG_SCHEMA, UPDATE_LOG_SCHEMA
from tardy.session import build_session


def _trigger(args) -> dict:
    if args.stream and not args.once:
        return {"processingTime": args.interval}
    return {"availableNow": True}


def ingest(spark, args) -> None:
    from tardy.plans import feed
    from tardy.streaming import ingest_stream
    if not args.stream:
        feed.run_ingest_job(spark, args.snapshots, args.log, args.quarantine)
        return
    stream = ingest_stream.landed_snapshot_stream(spark, args.snapshots,
                                                  max_files_per_trigger=args.max_files or ingest_stream.DEFAULT_FILES_PER_TRIGGER)
    ingest_stream.start_ingest_stream(stream, args.log, args.quarantine, args.checkpoint,
                                      _trigger(args)).awaitTermination()


def delays(spark, args) -> None:
    from tardy.plans import update_log
    from tardy.streaming import update_log_streams
    from tardy.streaming.common import file_stream
    params = {"window": args.window, "truncate": not args.exact,
              "missing_default": None if args.missing_null else 0}
    if not args.stream:
        update_log.run_stop_delay_job(spark, args.log, args.registry, args.out, **params)
        return
    stream = file_stream(spark, args.log, UPDATE_LOG_SCHEMA, max_files_per_trigger=args.max_files)
    late = update_log_streams.start_late_record_stream(
        spark, stream, f"{args.out}/late_records", f"{args.checkpoint}/late_records", _trigger(args),
        args.window, args.lateness)
    update_log_streams.start_stop_delays_stream(
        spark, stream, args.registry, f"{args.out}/result_log", args.checkpoint, _trigger(args),
        lateness=args.lateness, **params).awaitTermination()
    late.awaitTermination()


def serve(spark, args) -> None:
    from tardy.streaming import serving_stream
    from tardy.streaming.common import file_stream
    if args.frames:
        stream = file_stream(spark, args.frames, FRAMES_SCHEMA, max_files_per_trigger=args.max_files)
    else:
        stream = file_stream(spark, args.results, RESULT_LOG_SCHEMA, fmt="text",
                             max_files_per_trigger=args.max_files).select("value")
    query, _ = serving_stream.start_serving_stream(spark, stream, args.out, args.checkpoint, trigger=_trigger(args),
                                                   zoom=args.zoom, max_intensity=args.max_intensity)
    query.awaitTermination()


def board(spark, args) -> None:
    from tardy.streaming.common import file_stream
    from tardy.streaming.delay_service import start_delay_service
    stream = file_stream(spark, args.log, UPDATE_LOG_SCHEMA, max_files_per_trigger=args.max_files)
    running, _ = start_delay_service(spark, stream, args.registry, args.out, args.checkpoint, _trigger(args),
                                     args.lateness, zoom=args.zoom, max_intensity=args.max_intensity)
    for query in running:
        query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tardy")
    sub = parser.add_subparsers(dest="command", required=True)

    def common(p):
        p.add_argument("--stream", action="store_true", help="run continuously")
        p.add_argument("--interval", default="15 seconds", help="micro-batch interval")
        p.add_argument("--once", action="store_true",
                       help="with --stream: process everything that has landed, then stop")
        p.add_argument("--checkpoint", help="checkpoint folder (continuous runs)")
        p.add_argument("--max-files", type=int, default=None, help="files per micro-batch")

    def heat_map(p):
        p.add_argument("--zoom", type=int, default=DEFAULT_ZOOM, help="zoom level of the heat grid")
        p.add_argument("--max-intensity", type=float, default=DEFAULT_MAX_INTENSITY,
                       help="weight at which a cell of the heat grid is fully lit")

    p = sub.add_parser("ingest", help="snapshot files to the update log")
    p.add_argument("--snapshots", required=True)
    p.add_argument("--log", required=True)
    p.add_argument("--quarantine", required=True)
    common(p)
    p = sub.add_parser("delays", help="mean delay per stop and window")
    p.add_argument("--log", required=True)
    p.add_argument("--registry", required=True, help="stops.txt or a Parquet registry table")
    p.add_argument("--out", required=True)
    p.add_argument("--window", default="30 seconds")
    p.add_argument("--lateness", default="20 seconds")
    p.add_argument("--exact", action="store_true", help="exact instead of truncated means")
    p.add_argument("--missing-null", action="store_true",
                   help="an event without delay counts as NULL instead of 0")
    common(p)
    p = sub.add_parser("serve", help="serving state from delivered frames")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--frames", help="folder of delivered frames")
    source.add_argument("--results", help="result log written by delays")
    p.add_argument("--out", required=True)
    heat_map(p)
    common(p)
    p = sub.add_parser("board", help="the whole service from the update log")
    p.add_argument("--log", required=True)
    p.add_argument("--registry", required=True, help="stops.txt or a Parquet registry table")
    p.add_argument("--out", required=True)
    p.add_argument("--lateness", default="20 seconds")
    heat_map(p)
    common(p)

    args = parser.parse_args(argv)
    if args.stream and not args.checkpoint:
        parser.error("--stream needs --checkpoint")
    if args.command in ("serve", "board") and not args.checkpoint:
        parser.error(f"{args.command} needs --checkpoint")
    spark = build_session(f"tardy-{args.command}")
    {"ingest": ingest, "delays": delays, "serve": serve, "board": board}[args.command](spark, args)


if __name__ == "__main__":
    main()
