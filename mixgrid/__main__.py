"""Run one job from the command line.

    python -m mixgrid catalog.catalog_genre_report /data/tables --show 20
    spark-submit --py-files mixgrid.zip -m mixgrid playlists.build_playlists /data/tables --out /data/out/playlists

``--out`` writes the result as Parquet to a new folder (it must not exist yet); ``--show`` prints
the first rows. The session takes its settings (master, checkpoint folder, store) from the usual
Spark configuration; ``--master`` is a convenience for local runs.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from mixgrid.session import build_session

MODULES = ["catalog", "reports", "playlists", "pages", "audio", "ml", "cooccurrence"]


def resolve(name: str):
    """The job function named ``<module>.<job>`` in ``mixgrid.plans``."""
    module, _, job = name.partition(".")
    if module not in MODULES or not job:
        raise SystemExit(f"job must be <module>.<job> with module one of {', '.join(MODULES)}")
    fn = getattr(importlib.import_module(f"mixgrid.plans.{module}"), job, None)
    if fn is None or job.startswith("_"):
        raise SystemExit(f"no job {job!r} in mixgrid.plans.{module}")
    return fn


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="mixgrid", description="Run one mixgrid job on a folder of tables.")
    parser.add_argument("job", help="<module>.<job>, e.g. catalog.catalog_genre_report")
    parser.add_argument("data_dir", help="folder holding one Parquet table per input name")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(master=args.master, app_name=f"mixgrid {args.job}")
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
