"""Command line: run one job over a folder of raw tables and write its result.

    spark-submit --py-files staylens.zip staylens/__main__.py availability_runs s3a://bucket/raw s3a://bucket/out/runs
    python -m staylens monthly_review_counts /data/raw /data/out/december --format csv

    python -m staylens available_next_days /data/raw /data/out/free --set as_of='2026-03-01 08:00:00'

The job name is any function of ``staylens.plans.jobs`` taking ``(spark, data_dir)``.
City-level results are written partitioned by ``city`` when they have that column.
The output folder must not exist yet. Jobs that ask for ``as_of`` or ``from_date`` get the
current time (UTC) unless it is set.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable

from staylens.plans import jobs
from staylens.session import build_session


def job_options(job: Callable, given: list[str]) -> dict[str, object]:
    """The keyword parameters of a job from ``name=value`` texts, dates being now by default."""
    known = {name: p.default for name, p in inspect.signature(job).parameters.items()
             if p.default is not p.empty}
    now = dt.datetime.now(dt.timezone.utc)
    texts = {"as_of": f"{now:%Y-%m-%d %H:%M:%S}", "from_date": f"{now:%Y-%m-%d}"}
    texts = {name: text for name, text in texts.items() if name in known}
    for pair in given:
        name, _, text = pair.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        texts[name] = text
    return {name: int(text) if isinstance(known[name], int) else text
            for name, text in texts.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. availability_runs")
    parser.add_argument("data_dir", help="folder holding the raw tables")
    parser.add_argument("output", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, e.g. as_of='2026-03-01 08:00:00'")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job, None)
    if job is None or not callable(job):
        parser.error(f"unknown job {args.job!r}")
    try:
        options = job_options(job, args.set)
    except ValueError as problem:
        parser.error(str(problem))
    spark = build_session(args.master, app_name=f"staylens-{args.job}")
    result = job(spark, args.data_dir, **options)
    writer = result.write.format(args.format)
    if "city" in result.columns and args.format != "csv":
        writer = writer.partitionBy("city")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
