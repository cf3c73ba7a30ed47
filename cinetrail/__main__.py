"""Command line: run one job over a folder of raw tables and write its result.

    python -m cinetrail <job> <raw-folder> <output-path> [--format parquet|csv] [--user-id ID]

``spark-submit run_job.py`` takes the same arguments. The session comes from the submitting environment (master,
``spark.checkpoint.dir`` and resources are set there).
"""

from __future__ import annotations

import argparse
import inspect

from cinetrail import jobs
from cinetrail.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinetrail", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("raw_folder")
    parser.add_argument("output")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--user-id", type=int, help="user of a one-user report")
    args = parser.parse_args(argv)
    job = available_jobs()[args.job]
    chosen = {} if args.user_id is None else {"user_id": args.user_id}
    if chosen and "user_id" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no --user-id")
    result = job(build_session(), args.raw_folder, **chosen)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", "true").csv(args.output)
    else:
        writer.parquet(args.output)


if __name__ == "__main__":
    main()
