"""Run one job from the command line and write its result.

    spark-submit --py-files newsdesk.zip newsdesk/__main__.py trending_keywords \\
        --tables /data/warehouse/news --as-of 2022-07-01 \\
        --out /data/reports/trend_keyword_list --partition-by from_date

Any ``*_job`` function of the ``plans`` modules can be named without the
``_job`` suffix.  With ``--partition-by`` the output replaces only the
periods it contains, so a rerun of a day or month does not duplicate rows.
"""

from __future__ import annotations

import argparse
import inspect

from newsdesk.plans import articles, chains, companies, keyword_reports, models, publishing, related
from newsdesk.session import build_session
from newsdesk.sources.files import write_partitioned

MODULES = (keyword_reports, companies, articles, models, publishing, related, chains)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                jobs[name[:-4]] = fn
    return jobs


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="newsdesk", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    parser.add_argument("--as-of", help="reporting day (yyyy-MM-dd) for jobs that take one")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--partition-by", nargs="*", default=[], help="period columns of the output")
    args = parser.parse_args(argv)

    spark = build_session()
    fn = jobs[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    result = fn(spark, args.tables, **kwargs)
    if args.partition_by:
        write_partitioned(result, args.out, args.partition_by)
    else:
        result.write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
