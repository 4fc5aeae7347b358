"""Builds user profiles from plain text files, with all paths on the command line.

    python -m adlog.text_profiles LOG APPS STOP_WORDS RESPONSES OUT [--table PATH]
    spark-submit --py-files adlog.zip adlog/text_profiles.py LOG APPS STOP_WORDS RESPONSES OUT

LOG holds raw log lines, APPS lines ``appid:appname`` (the last line of an id counts) and STOP_WORDS one word
per line; each is a file or a folder of files. RESPONSES is the table of saved geocoder responses. OUT receives
one line of weighted tags per user and must not exist. ``--table`` keeps the typed log there.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adlog.plans.profiles import profiles_from_text_files_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m adlog.text_profiles", description="Build user profiles from text files.")
    for name in ("log", "apps", "stop_words", "responses", "out"):
        parser.add_argument(name)
    parser.add_argument("--table", help="where to keep the typed log")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("adlog-text-profiles").getOrCreate()
    profiles_from_text_files_job(spark, args.log, args.apps, args.stop_words, args.responses, args.out, args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
