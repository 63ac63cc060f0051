"""Run one job from the command line: ``python -m tunestar <job> <data_dir> [--rows N]``.

``python -m tunestar load_folders --log URI --json-paths URI --songs URI --target URI``
loads folders of JSON files into named tables below the target.
"""

from __future__ import annotations

import argparse
import inspect

from tunestar.plans import (
    dimensions,
    estimates,
    fact_reports,
    graphs,
    journeys,
    layouts,
    listening,
    matching,
    models,
    named_star,
    quality,
    recovery,
    star_jobs,
    streams,
)

MODULES = (star_jobs, listening, fact_reports, quality, dimensions, layouts, recovery, estimates, graphs,
           journeys, matching, models, streams)


def jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main() -> None:
    from tunestar.session import build_session

    parser = argparse.ArgumentParser(prog="tunestar", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20, help="rows of the result to show")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    folders = ("log", "json_paths", "songs", "target")
    for name in folders:
        parser.add_argument(f"--{name.replace('_', '-')}", help="for load_folders")
    parser.add_argument("--database", default="star", help="for load_folders: name of the tables' database")
    args = parser.parse_args()
    if args.job == "load_folders":
        uris = [getattr(args, name) for name in folders]
        if not all(uris):
            parser.error("load_folders needs --log, --json-paths, --songs and --target")
        named_star.load_folders(build_session(args.master), *uris, args.database).show(args.rows, truncate=False)
        return
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            summary = ((available[name].__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:40s} {summary}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; see --list ({args.job})")
    spark = build_session(args.master)
    available[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
