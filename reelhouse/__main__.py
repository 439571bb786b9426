"""Command line: run a catalog job or show a query.

    python -m reelhouse cleanup_run --catalog /data/catalog --out /data/run-1
    python -m reelhouse build_playlist --catalog /data/catalog --show 20
    python -m reelhouse build_playlist --catalog /data/catalog --out /data/pl --format parquet
"""

from __future__ import annotations

import argparse
import inspect

from reelhouse.plans import (activity, browse, catch_up, daily, decisions, downloads, feeds, ingest, media_folder,
                             publishers, quality, queues, ratings, reports, retention, roster, sessions, write_back)
from reelhouse.session import build_session
from reelhouse.streaming import decisions as decision_stream
from reelhouse.streaming import ingest as ingest_stream

MODULES = (activity, browse, catch_up, daily, decisions, downloads, feeds, ingest, media_folder, publishers, quality,
           queues, ratings, reports, retention, roster, sessions, write_back, decision_stream, ingest_stream)


def available() -> dict:
    """Public functions of the plan modules that need no more than ``spark``
    and ``location``."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            optional = all(p.default is not p.empty for p in list(params.values())[2:])
            if list(params)[:2] == ["spark", "location"] and optional:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    jobs = available()
    parser = argparse.ArgumentParser(prog="reelhouse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("name", choices=sorted(jobs))
    parser.add_argument("--catalog", required=True, help="folder holding the catalog tables")
    parser.add_argument("--out", help="output folder (jobs write their tables there)")
    parser.add_argument("--format", default=None, choices=["parquet", "json"],
                        help="write a query's result to --out in this format")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None)
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, cluster=args.cluster)
    fn = jobs[args.name]
    takes_out = "out" in inspect.signature(fn).parameters
    result = fn(spark, args.catalog, out=args.out) if takes_out and args.out else fn(spark, args.catalog)
    if args.out and not takes_out:
        result.write.mode("errorifexists").format(args.format or "parquet").save(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
