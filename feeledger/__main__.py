"""Command line: build the rollup tables, or rebuild one section.

    python -m feeledger build --data DIR --out DIR [--only SECTION]

DIR may be any path Spark can read and write. The session takes its
settings from spark-submit or the environment; the job settings it relies on
(AQE, UTC, dynamic partition overwrite) are applied on top.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from feeledger.plans import build
    from feeledger.session import apply_job_conf, build_session

    p = argparse.ArgumentParser(prog="feeledger")
    sub = p.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("build", help="build every section, or one with --only")
    b.add_argument("--data", required=True, help="folder of the input tables")
    b.add_argument("--out", required=True, help="folder for the rollup tables")
    b.add_argument("--only", choices=build.SECTIONS, help="rebuild one section, leaving the others")
    args = p.parse_args(argv)

    spark = build_session("feeledger-build")
    apply_job_conf(spark)
    if args.only:
        notes = build.rebuild(spark, args.data, args.out, args.only)
    else:
        build.full_build(spark, args.data, args.out)
        notes = spark.read.parquet(f"{args.out.rstrip('/')}/_notes")
    for r in notes.orderBy("section", "level", "label").collect():
        print(f"[{r['level']}] {r['section']}: {r['note']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
