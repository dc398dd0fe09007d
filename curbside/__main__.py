"""Command line: `python -m curbside pipeline --tables DIR --out DIR`
or `python -m curbside report NAME --tables DIR`."""

from __future__ import annotations

import argparse
import json

from curbside.session import build_session


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="curbside")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("pipeline", help="convert, clean, link and enrich the tickets")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    r = sub.add_parser("report", help="show one report")
    r.add_argument("name")
    r.add_argument("--tables", required=True)
    r.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "pipeline":
        from curbside.plans.jobs import run_pipeline

        print(json.dumps(run_pipeline(spark, args.tables, args.out), default=str, indent=2))
    else:
        from curbside.plans import enrichment, linking, ml, stream, tickets

        for module in (tickets, linking, enrichment, ml, stream):
            fn = getattr(module, args.name, None)
            if callable(fn):
                fn(spark, args.tables).show(args.rows, truncate=False)
                return
        raise SystemExit(f"unknown report {args.name}")


if __name__ == "__main__":
    main()
