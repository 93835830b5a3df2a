"""Command line: ``python -m tally list`` or ``python -m tally run NAME DATA_DIR``.

``run`` executes one query over the tables in DATA_DIR and either shows
the first rows or writes the whole result as parquet (``--output``).
Submit the same module to a cluster with ``spark-submit``; the session
picks up the cluster's settings, including ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from tally.plans.catalog import queries
from tally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the full result as parquet to this new folder")
    run.add_argument("--replace", metavar="FOLDER", help="folder whose stored result the query replaces, if it keeps one")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    catalog = queries()
    if args.command == "list":
        for name in sorted(catalog):
            print(f"{name:32s} {(catalog[name].__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(app_name=f"tally-{args.name}")
    result = catalog[args.name](spark, args.data_dir, **({"output": args.replace} if args.replace else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
