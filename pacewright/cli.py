"""Run a job from the command line: `python -m pacewright JOB --data-dir FOLDER`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pacewright.catalog import JOBS
from pacewright.config import PERIOD_KINDS, Labels, Settings
from pacewright.plans import publications
from pacewright.session import build_session
from pacewright.sources.schemas import CSV_DIALECT

_PERIOD_KINDS_BY_NAME = {kind.name: kind for kind in PERIOD_KINDS}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if not (args.data_dir or args.landing_dir or args.output_dir):
        parser.error("nothing to read: give --data-dir, --landing-dir or --output-dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pacewright").setLevel(logging.INFO)

    args.labels = Labels(
        **{field.name: getattr(args, field.name) for field in fields(Labels)}
    )
    settings = Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
    job = JOBS[args.job]
    if job is publications.write_publication_tables:
        job = partial(job, kind=_PERIOD_KINDS_BY_NAME[args.period_kind])
    result_df = job(build_session(args.master), args.data_dir, settings)
    if args.to_parquet:
        result_df.write.parquet(args.to_parquet)
    elif args.to_csv:
        result_df.write.options(**CSV_DIALECT).csv(args.to_csv)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="pacewright",
        description="Run one job. Its first rows are shown unless it is told where to save them.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "--data-dir", help="folder of input tables; without it they start empty"
    )
    parser.add_argument(
        "--landing-dir", help="folder with a subfolder of uploads per account id"
    )
    parser.add_argument(
        "--output-dir", help="shared folder for the tables that jobs keep"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    parser.add_argument(
        "--period-kind",
        choices=_PERIOD_KINDS_BY_NAME,
        default="daily",
        help="for write_publication_tables",
    )
    parser.add_argument(
        "--account-buckets", type=int, help="groups of accounts in a new table"
    )
    parser.add_argument(
        "--stream-interval", help='keep a stream running, such as "5 minutes"'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most input files in a micro-batch"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")

    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet", metavar="FOLDER", help="save the result to a new folder"
    )
    output_group.add_argument(
        "--to-csv", metavar="FOLDER", help="save the result to a new folder"
    )

    label_group = parser.add_argument_group("labels")
    for field in fields(Labels):
        flag = "--" + field.name.replace("_", "-")
        label_group.add_argument(
            flag, default=field.default, metavar="TEXT", help="default: %(default)s"
        )
    return parser
