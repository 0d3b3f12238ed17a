"""Command line: list the jobs, import raw files, or run a job."""

import argparse
import logging
from collections.abc import Sequence

from casemill import catalog
from casemill.plans.ingestion.files import import_files
from casemill.session import get_or_create_session
from casemill.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="casemill", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as 'local[8]'; leave out under spark-submit",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show every job and what it is for")

    import_parser = subparsers.add_parser(
        "import", help="turn a folder of archives and text files into a data folder"
    )
    import_parser.add_argument("raw_dir")
    import_parser.add_argument("data_dir")

    run_parser = subparsers.add_parser(
        "run", help="run one job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--out-dir",
        help="where to store the job's tables, or its result if it has none",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:30}{catalog.get_job_description(job)}"
                for name, job in catalog.jobs().items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("casemill").setLevel(logging.INFO)
    spark = get_or_create_session(args.master)
    if args.command == "import":
        import_files(spark, args.raw_dir, args.data_dir)
        return

    job = catalog.jobs()[args.job]
    if catalog.writes_tables(job):
        result_df = job(spark, args.data_dir, args.out_dir)
    elif args.out_dir:
        result_df = Warehouse(spark, args.out_dir).replace_table(
            args.job, job(spark, args.data_dir)
        )
    else:
        result_df = job(spark, args.data_dir)
    result_df.show()


if __name__ == "__main__":
    main()
