"""Run one of the built-in jobs."""

from argparse import ArgumentParser
from collections.abc import Sequence

from strata.jobs import get_all_jobs
from strata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and show its first rows, or write the full result to a new directory."""
    parser = ArgumentParser(prog="strata.jobs", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_all_jobs().items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "--out", help="a new folder for the whole result, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
