"""Command line: run one job or the whole pipeline over a folder of input tables.

    python -m questline query daily_active --data /data/telemetry --out /shared/results
    python -m questline full-run --data /data/telemetry --run /shared/runs/2026-06-02
    python -m questline list

``query`` writes the job's result as a new version of a table of the same
name under ``--out`` (see ``questline.sources.store``).  ``full-run`` runs
ingest, transform, analysis and report into ``--run`` and resumes there
after a stop.  Under spark-submit the session comes from the submit
configuration; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from questline import schemas
from questline.plans import jobs, stages
from questline.session import build_session
from questline.sources import tables
from questline.sources.store import TableStore


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="questline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="names of the jobs")
    query = sub.add_parser("query", help="run one job and write its result")
    query.add_argument("name", choices=job_names())
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument("--out", required=True, help="table folder for the result")
    run = sub.add_parser("full-run", help="run the four stages, resuming after a stop")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument("--run", required=True, help="folder for this run's tables")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.command == "query":
        result = getattr(jobs, args.name)(spark, args.data)
        rows = TableStore(spark, args.out).write(args.name, result)
        print(f"{args.name}: {rows} rows")
        return
    paths = [tables.table_path(args.data, n) for n in ("player_events", "metadata_responses", "store_responses")]
    flat_metadata = tables.read_declared(spark, tables.table_path(args.data, "game_metadata"), schemas.GAME_METADATA, [])
    flat_stats = tables.read_declared(spark, tables.table_path(args.data, "store_stats"), schemas.STORE_STATS, [])
    stages.full_run(spark, *paths, flat_metadata, flat_stats, args.run).show(100, truncate=False)


if __name__ == "__main__":
    main()
