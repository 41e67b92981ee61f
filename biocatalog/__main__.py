"""Run one job over a data folder and write its result.

    python -m biocatalog JOB ROOT OUT [--format parquet|tsv]

JOB is a job name of ``biocatalog.plans.jobs`` (for example ``catalog_v3``),
ROOT the folder holding the input tables, OUT where the result is written.
"""

from __future__ import annotations

import argparse
import inspect

from biocatalog.plans import jobs
from biocatalog.session import build_session
from biocatalog.sources.flat_files import write_tsv


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m biocatalog", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output folder (overwritten)")
    parser.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"biocatalog-{args.job}")
    df = getattr(jobs, args.job)(spark, args.root)
    if args.format == "tsv":
        write_tsv(df, args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
