"""Run one tillflow job from the command line, for example with spark-submit.

    spark-submit --py-files tillflow.zip tillflow/cli.py sales_daily --data /data/pos --out /exports/sales_daily

The job reads the source tables of ``--data``; its result is shown, or
written as Parquet to ``--out``.  Keyword parameters go as ``--param k=v``.
"""

from __future__ import annotations

import argparse
import inspect

from tillflow.jobs import attributes, compliment, documents, exports, insights, notes, quality, reports, runs, sales, tax

MODULES = (sales, tax, compliment, runs, reports, quality, attributes, notes, documents, exports, insights)


def job_catalog() -> dict:
    """Every public job function ``job(spark, data_dir, ...)`` by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith(("_", "build_")) and runnable:
                out[name] = fn
    out["read_mart_period"] = sales.read_mart_month
    return out


def main(argv=None) -> None:
    """Parse the command line, run the job and show or write its result."""
    from tillflow.session import build_session
    parser = argparse.ArgumentParser(description="Run a tillflow job")
    parser.add_argument("job", choices=sorted(job_catalog()))
    parser.add_argument("--data", required=True, help="folder with one Parquet dataset per source table")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = parser.parse_args(argv)
    spark = build_session(args.master, shuffle_partitions=None)
    params = dict(p.split("=", 1) for p in args.param)
    result = job_catalog()[args.job](spark, args.data, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
