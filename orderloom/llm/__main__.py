"""Run a text processing job on the tables in a data directory and write the result as Parquet."""

import argparse

from orderloom.llm.jobs import JOBS
from orderloom.session import build_session

if __name__ == "__main__":
    purposes = "\n".join(f"  {name:24} {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "orderloom.llm",
        description=__doc__,
        epilog=f"jobs:\n{purposes}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args()
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output)
