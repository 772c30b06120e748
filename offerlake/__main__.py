"""Run one job from the command line.

    python -m offerlake publish.daily_refresh --root /data/offers --param work=/data/daily \\
        --param target=/data/published --output /data/out/metric

``JOB`` is ``<module>.<function>`` of ``offerlake.jobs`` (for example ``models.region_daily_metric``
or ``checks.check_suite``).  ``--param name=value`` passes keyword parameters as text.  The
result is written as Parquet to the new folder ``--output`` when given, otherwise its first rows are shown.
With ``spark-submit``, ship the package (``--py-files``) and run this module's file.
"""

from __future__ import annotations

import argparse
import importlib

from offerlake.session import build_session


def run(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="offerlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in offerlake.jobs")
    parser.add_argument("--root", required=True, help="folder holding the raw Parquet tables")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"offerlake.jobs.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    for name, value in params.items():
        if value.lstrip("-").isdigit():
            params[name] = int(value)
    spark = build_session(app_name=f"offerlake {args.job}")
    result = job(spark, args.root, **params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    run()
