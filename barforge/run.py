"""Command-line runner: ``python -m barforge.run JOB TABLES_DIR OUT_DIR``.

Runs one job over the tables in TABLES_DIR and writes its result as Parquet
to OUT_DIR.  ``python -m barforge.run --list`` prints the job names.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from barforge.plans.catalog import JOBS


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(JOBS)))
        return 0
    if len(argv) != 3 or argv[0] not in JOBS:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    job, tables_dir, out = argv
    spark = SparkSession.builder.appName(f"barforge-{job}").getOrCreate()
    JOBS[job](spark, tables_dir).write.mode("overwrite").parquet(out)
    return 0


def console() -> int:
    """Entry point of the ``barforge`` command."""
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
