"""Run one job from the command line.

    spark-submit --master yarn -m hatesift classify_tweets_tuned_mlp hdfs:///data/hate
    python -m hatesift test_accuracy_naive_bayes /data/hate --show 20
    python -m hatesift tune_from_files /data/corpus_files

The job's result is shown (``--show``) or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import inspect

from hatesift.plans import (
    campaign_jobs, classification, corpus_reports, feed_jobs, file_jobs, model_reports, retraining, stream_jobs,
)
from hatesift.session import build_session

MODULES = (campaign_jobs, classification, corpus_reports, feed_jobs, file_jobs, model_reports, retraining, stream_jobs)
# A job's second parameter: a folder of Parquet tables, or of corpus files.
FOLDERS = ("data_dir", "base_dir")


def jobs() -> dict:
    """Every public (spark, folder) job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and len(params) > 1 and params[0].name == "spark" and params[1].name in FOLDERS
                    and all(p.default is not p.empty for p in params[2:])):
                found[name] = fn
    return found


def main(argv=None) -> None:
    """Parse the command line, run the named job and show or write its result."""
    known = jobs()
    parser = argparse.ArgumentParser(prog="hatesift", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir", help="folder of Parquet tables (tweets, manifest, ...), or of corpus files for the *_from_files jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"hatesift-{args.job}")
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
