"""Command line: ``python -m tarmac JOB ...`` (or through ``spark-submit``).

Jobs (each writes into a new folder OUT/run-<id>):
  prepare FLIGHTS OUT             clean raw records into prepared and audit tables
  profile FLIGHTS OUT             cleaning report, delay profile, delay by carrier and month
  prepare-extracts LINES OUT      load extract lines (or --files CSV folder) and clean them
  train FLIGHTS OUT               fit, save (OUT/model) and evaluate (OUT/report)
  score FEED MODEL OUT            score feed records with a saved model
  tune FLIGHTS OUT                cross-validate the regularization grid and refit the winner
  stream-prepare FOLDER OUT       clean a feed folder continuously into OUT/prepared
  stream-score FOLDER MODEL OUT   score a feed folder continuously into OUT/scored
"""

import argparse
import os

from pyspark.sql import SparkSession

from tarmac.operators import model as mdl
from tarmac.plans import jobs
from tarmac.streaming import feed as fd


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--files", action="store_true", help="read CSV files, not a lines table")
    parser.add_argument("--once", action="store_true", help="stop a stream when caught up")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tarmac-{args.job}").getOrCreate()
    p = args.paths
    if args.job == "prepare":
        jobs.prepare_job(spark, p[0], p[1])
    elif args.job == "profile":
        jobs.profile_job(spark, p[0], p[1])
    elif args.job == "prepare-extracts":
        jobs.prepare_extracts_job(spark, p[0], p[1], from_files=args.files)
    elif args.job == "train":
        jobs.train_job(spark, p[0], p[1])
    elif args.job == "score":
        jobs.score_job(spark, p[0], p[1], p[2])
    elif args.job == "tune":
        jobs.tune_job(spark, p[0], p[1])
    elif args.job == "stream-prepare":
        feed = fd.read_feed(spark, p[0], schema=fd.feed_schema())
        queries = fd.run_prepare(feed, os.path.join(p[1], "prepared"), os.path.join(p[1], "audit"),
                                 os.path.join(p[1], "checkpoints"), available_now=args.once)
        for q in queries:
            q.awaitTermination()
    elif args.job == "stream-score":
        model = mdl.load_model(p[1])
        feed = fd.read_feed(spark, p[0], schema=fd.feed_schema())
        q = fd.append_to_table(fd.scored_feed(feed, model), os.path.join(p[2], "scored"),
                               os.path.join(p[2], "checkpoint"), available_now=args.once)
        q.awaitTermination()
    else:
        parser.error(f"unknown job {args.job}")


if __name__ == "__main__":
    main()
