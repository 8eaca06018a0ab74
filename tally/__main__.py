"""Command line: ``python -m tally <job> ...`` (or through ``spark-submit``).

Jobs:
  monthly-battery INPUT OUTPUT [--format text|parquet] [--header-rule digit|letter]
      Monthly max/mean/min battery level of raw device log lines; writes OUTPUT/stats as keyed
      JSON lines and OUTPUT/rejects with every unparseable data line and its reason.
  word-index CORPUS_FOLDER OUTPUT [--files K]
      For every word of the files directly in CORPUS_FOLDER, the file where it occurs most;
      writes one sorted text file (or K range-ordered files).
  phrase-search CORPUS_FOLDER OUTPUT PHRASE...
      The files directly in CORPUS_FOLDER that hold each phrase, how often and how well they fit, as Parquet.
  rating-correlations EPISODES LINES CHARACTERS LEXICON OUTPUT [--format parquet|csv]
      The four per-episode feature tables and the seven rating correlations, as Parquet.
"""

from __future__ import annotations

import argparse

from tally.config import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one whole job."""
    parser = argparse.ArgumentParser(prog="tally", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    jobs = parser.add_subparsers(dest="job", required=True)
    monthly = jobs.add_parser("monthly-battery")
    monthly.add_argument("input")
    monthly.add_argument("output")
    monthly.add_argument("--format", default="text", choices=["text", "parquet"])
    monthly.add_argument("--header-rule", default="digit", choices=["digit", "letter"])
    index = jobs.add_parser("word-index")
    index.add_argument("corpus")
    index.add_argument("output")
    index.add_argument("--files", type=int, default=1)
    search = jobs.add_parser("phrase-search")
    search.add_argument("corpus")
    search.add_argument("output")
    search.add_argument("phrases", nargs="+")
    ratings = jobs.add_parser("rating-correlations")
    for name in ("episodes", "lines", "characters", "lexicon", "output"):
        ratings.add_argument(name)
    ratings.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    spark = build_session(f"tally-{args.job}")
    if args.job == "monthly-battery":
        from tally.jobs.readings import run_monthly_battery_job

        run_monthly_battery_job(spark, args.input, args.output, input_format=args.format, header_rule=args.header_rule)
    elif args.job == "word-index":
        from tally.jobs.words import run_word_index_job

        run_word_index_job(spark, args.corpus, args.output, num_files=args.files)
    elif args.job == "phrase-search":
        from tally.jobs.words import run_phrase_search_job

        run_phrase_search_job(spark, args.corpus, args.phrases, args.output)
    else:
        from tally.jobs.episodes import run_rating_correlations_job

        run_rating_correlations_job(
            spark, args.episodes, args.lines, args.characters, args.lexicon, args.output, input_format=args.format
        )


if __name__ == "__main__":
    main()
