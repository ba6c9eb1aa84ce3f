"""Run one job from the command line (with ``spark-submit`` or plain ``python``).

    python -m tabscore list
    python -m tabscore run train_best_classifier /data/health
    python -m tabscore run decode_and_clean_requests /data/health --output /data/out/clean --format parquet
    python -m tabscore train /data/health/offline.csv /shared/models/best
    python -m tabscore publish /data/health/online.csv --input-servers kafka:29092 --limit 20
    python -m tabscore serve /shared/models/best/model /shared/checkpoints/scoring --input-servers kafka:29092 \
        --output-servers kafka:29092

Without ``--output`` the first rows are printed. The session comes from the
environment (``spark-submit`` settings or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from tabscore.plans import evaluation, models, requests, streams, survey

_MODULES = (survey, requests, models, streams, evaluation)


def jobs() -> dict:
    """Every job of the plans modules: public functions taking ``(spark, table_dir)``
    and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "table_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tabscore")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("table_dir")
    run.add_argument("--output", help="write the result here instead of printing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print without --output")
    serve = sub.add_parser("serve", help="score an input topic into an output topic until stopped")
    serve.add_argument("model_path")
    serve.add_argument("checkpoint")
    _topic_args(serve, "input", "health_data")
    _topic_args(serve, "output", "health_data_predicted")
    serve.add_argument("--starting-offsets", default="latest", choices=["latest", "earliest"])
    serve.add_argument("--available-now", action="store_true", help="stop once everything available is scored")
    publish = sub.add_parser("publish", help="publish a table's rows as unlabelled feature messages")
    publish.add_argument("table_path", help="a Parquet table, or a headed CSV file or folder")
    _topic_args(publish, "input", "health_data")
    publish.add_argument("--limit", type=int, help="send only the first N rows in table order")
    train = sub.add_parser("train", help="tune the classifier families on a labelled table and save the best")
    train.add_argument("table_path", help="a Parquet table, or a headed CSV file or folder")
    train.add_argument("model_home", help="folder for the model, its report and the candidates table")
    train.add_argument("--label", help="label column; name the features too (default: the survey's columns)")
    for role in ("binary", "ordinal", "continuous"):
        train.add_argument(f"--{role}", nargs="*", default=[], metavar="COLUMN", help=f"{role} feature columns")
    train.add_argument("--folds", type=int, default=3)
    train.add_argument("--test-fraction", type=float, default=0.2)
    train.add_argument("--parallelism", type=int, default=4, help="models fitted at a time in each family")
    train.add_argument("--partitions", type=int, help="tasks that share one fit (default: more for larger tables)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "serve":
        return _serve(args)
    if args.command == "publish":
        return _publish(args)
    if args.command == "train":
        return _train(args)
    if args.command == "list":
        for name, fn in available.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if inspect.getdoc(fn) else ""
            print(f"{name:32s} {summary}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tabscore-{args.job}").getOrCreate()
    result = available[args.job](spark, args.table_dir)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


def _topic_args(parser, role: str, default_name: str) -> None:
    parser.add_argument(f"--{role}-topic", default=default_name)
    parser.add_argument(f"--{role}-servers", help="Kafka bootstrap servers")
    parser.add_argument(f"--{role}-folder", help="a folder standing in for the topic")


def _topic(args, role: str):
    from tabscore.sources.topics import Topic

    return Topic(getattr(args, f"{role}_topic"), bootstrap_servers=getattr(args, f"{role}_servers"),
                 folder=getattr(args, f"{role}_folder"))


def _serve(args) -> int:
    from pyspark.sql import SparkSession

    from tabscore.streaming.scoring import start_scoring_stream

    spark = SparkSession.builder.appName("tabscore-serve").getOrCreate()
    query = start_scoring_stream(spark, args.model_path, _topic(args, "input"), _topic(args, "output"),
                                 args.checkpoint, starting_offsets=args.starting_offsets,
                                 available_now=args.available_now)
    query.awaitTermination()
    return 0


def _read_any(spark, path: str):
    from tabscore.sources.tables import read_csv_table, with_row_key

    if path.rstrip("/").endswith(".parquet"):
        return with_row_key(spark.read.parquet(path), path)
    return with_row_key(read_csv_table(spark, path))


def _train(args) -> int:
    from pyspark.sql import SparkSession

    from tabscore.plans.models import TrainingSettings, declared_rows, train_and_save
    from tabscore.spec import SURVEY_SPEC, FeatureSpec

    spec = SURVEY_SPEC
    if args.label:
        spec = FeatureSpec(args.label, tuple(args.binary), tuple(args.ordinal), tuple(args.continuous))
    elif args.binary or args.ordinal or args.continuous:
        raise SystemExit("feature columns need --label")
    settings = TrainingSettings(args.folds, args.test_fraction, args.parallelism, args.partitions)
    spark = SparkSession.builder.appName("tabscore-train").getOrCreate()
    rows = declared_rows(_read_any(spark, args.table_path), spec)
    train_and_save(rows, args.model_home, spec, settings).show(truncate=False)
    return 0


def _publish(args) -> int:
    from pyspark.sql import SparkSession

    from tabscore.plans.streams import publish_table
    from tabscore.sources.tables import read_csv_table

    spark = SparkSession.builder.appName("tabscore-publish").getOrCreate()
    path = args.table_path
    table = spark.read.parquet(path) if path.rstrip("/").endswith(".parquet") else read_csv_table(spark, path)
    publish_table(table, _topic(args, "input"), args.limit)
    return 0


if __name__ == "__main__":
    sys.exit(main())
