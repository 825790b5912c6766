"""Command line: run a named job over a folder of input tables.

    python -m folio list
    python -m folio run review_queue --input /data/docs [--param k=20] [--show 20] [--output /shared/out/review_queue]
    python -m folio refresh --input /data/docs --output /shared/folio/tables
    python -m folio report review_queue --tables /shared/folio/tables [--param k=20]

``run`` prints the first rows (``--show``) or writes the result as parquet to
a new ``--output`` folder.  ``refresh`` writes the five document tables and
prints their row counts.  ``report`` reads the insight table of a refresh
instead of computing it again.  ``--param name=value`` sets a parameter of the
job or report and may be repeated; values are Python literals or plain text.  Set ``spark.checkpoint.dir`` (``--conf``) to shared
storage on a cluster.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys

from folio.plans import jobs, reports
from folio.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and not n.startswith("_") and f.__module__ == jobs.__name__)


def _report_names() -> list[str]:
    """Reports that need nothing but the insight table."""
    return sorted(n for n, f in vars(reports).items()
                  if inspect.isfunction(f) and next(iter(inspect.signature(f).parameters), None) == "insights")


def parameters(pairs: list[str]) -> dict:
    """``name=value`` pairs as keyword arguments."""
    out = {}
    for name, _, value in (pair.partition("=") for pair in pairs):
        try:
            out[name] = ast.literal_eval(value)
        except (ValueError, SyntaxError):
            out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="folio", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=_job_names())
    refresh = sub.add_parser("refresh", help="write the five document tables")
    report = sub.add_parser("report", help="run one report over the tables of a refresh")
    report.add_argument("report", choices=_report_names())
    report.add_argument("--tables", required=True, help="folder that a refresh wrote")
    for p in (run, refresh):
        p.add_argument("--input", required=True, help="folder holding the input parquet tables")
    for p in (run, report):
        p.add_argument("--param", action="append", default=[], help="name=value parameter of the job or report")
        p.add_argument("--show", type=int, default=20)
        p.add_argument("--output", default=None, help="new folder to write the result to")
    for p in (run, refresh, report):
        p.add_argument("--master", default=None)
        p.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    refresh.add_argument("--output", required=True, help="new folder for the tables")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_job_names()))
        return 0
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(args.master, "folio-cli", conf)
    if args.command == "refresh":
        jobs.document_refresh(spark, args.input, out_dir=args.output).show()
        return 0
    if args.command == "report":
        df = getattr(reports, args.report)(spark.read.parquet(f"{args.tables}/insights"), **parameters(args.param))
    else:
        df = getattr(jobs, args.job)(spark, args.input, **parameters(args.param))
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
