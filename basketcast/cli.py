"""The command line: one subcommand per job, with every setting as an option."""

import argparse
import dataclasses
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from basketcast.models.bundle import Bundle
from basketcast.models.features import INPUT_SETS
from basketcast.models.linear import Recipe
from basketcast.operators.scaling import Scaler
from basketcast.operators.vocabulary import Vocabulary
from basketcast.plans import (
    backtest,
    fitting,
    forecasting,
    incremental,
    inspection,
    loading,
    preparation,
    training,
)
from basketcast.plans.cross_validation import N_FOLDS, SLOT_COUNTS, cross_validate_slots
from basketcast.plans.retraining import retrain_bundle
from basketcast.session import build_session, create_small_df, temporary_tables
from basketcast.settings import DataSettings, TrainSettings
from basketcast.sources.tables import read_table
from basketcast.streaming.lines import ingest_exports
from basketcast.streaming.monitoring import monitor_models
from basketcast.streaming.orders import follow_sequences, maintain_forecasts
from basketcast.streaming.running import read_parquet_stream

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job that they name."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("basketcast").setLevel(logging.INFO)
    with temporary_tables():
        arguments.run(
            SparkSession.getActiveSession()
            or build_session(f"basketcast {arguments.job}"),
            arguments,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "basketcast", description="Prepare order histories and predict next orders."
    )
    jobs = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add(
        run: Callable[[SparkSession, Arguments], None],
        *paths: str,
        settings: Sequence[type] = (),
    ) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            run.__name__.strip("_").replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
        )
        job.set_defaults(run=run)
        for path in paths:
            job.add_argument(path)
        for field in {
            field.name: field for kind in settings for field in dataclasses.fields(kind)
        }.values():
            option = f"--{field.name.replace('_', '-')}"
            job.add_argument(
                option,
                type=field.type,
                default=field.default,
                help=f"default: {field.default}",
            )
        return job

    train = add(_train, "lines", "output", settings=[DataSettings, TrainSettings])
    train.add_argument(
        "--pause-after",
        type=int,
        metavar="EPOCHS",
        help="stop early; go on later with --resume",
    )
    for job in (
        add(_prepare_orders, "lines", "output", settings=[DataSettings]),
        add(_prepare, "lines", "output", settings=[DataSettings]),
        train,
    ):
        job.add_argument(
            "--csv",
            action="store_true",
            help="the lines are one CSV export or a folder of them",
        )
        job.add_argument(
            "--resume",
            action="store_true",
            help="keep what an earlier run has finished",
        )
    add(_prepare_sequences, "orders", "output", settings=[DataSettings])
    add(_prepare_samples, "sequences", "vocabulary", "output", settings=[DataSettings])
    add(_prepare_features, "sequences", "vocabulary", "output", settings=[DataSettings])
    add(_bucket, "orders", "output").add_argument(
        "--buckets", type=int, help="default: by the number of orders"
    )
    add(_backtest, "orders", "output", settings=[DataSettings]).add_argument(
        "--period", choices=backtest.PERIODS, default="quarter"
    )
    add(_judge, "scores", "sequences", "vocabulary", "output")
    add(_index, "sequences", "output")
    add(_fetch, "sequences", "vocabulary").add_argument(
        "customers", nargs="+", metavar="CUSTOMER"
    )
    add(_fit, "prepared", "bundle").add_argument(
        "--inputs", choices=INPUT_SETS, default="full"
    )
    validate = add(_cross_validate, "sequences", "scaler", "output")
    validate.add_argument("--slots", type=int, nargs="+", default=SLOT_COUNTS)
    validate.add_argument("--folds", type=int, default=N_FOLDS)
    add(_retrain, "bundle", "orders", "output").add_argument(
        "--resume", action="store_true", help="keep what an earlier run has finished"
    )
    add(_evaluate, "bundle", "sequences")
    add(_score, "bundle", "sequences", "output").add_argument(
        "--ranked",
        action="store_true",
        help="store the ten best products instead of all logits",
    )
    add(_forecast, "bundle", "orders", "output")
    add(_check_forecasts, "bundle", "lines", "exports", "output")
    add(_load, "file", "output")
    add(_quarantine, "lines", "output")
    for job in (add(_append, "exports", "output"), add(_merge, "exports", "output")):
        job.add_argument(
            "--start-from",
            metavar="LINES",
            help="first replace the table by one made from these lines",
        )
    add(_refresh, "scaler", "output", settings=[DataSettings])
    monitor = add(_monitor, "scores", "sequences", "vocabulary", "output")
    monitor.add_argument(
        "--retries-within",
        type=_seconds,
        metavar="SECONDS",
        help="forget older predictions' keys",
    )
    for job in (
        add(_ingest, "exports", "output"),
        add(_follow_sequences, "scaler", "orders", "output", settings=[DataSettings]),
        add(_follow_forecasts, "bundle", "orders", "output"),
        monitor,
    ):
        job.add_argument(
            "--every", type=_seconds, metavar="SECONDS", help="keep watching"
        )
    return parser


def _seconds(text: str) -> datetime.timedelta:
    return datetime.timedelta(seconds=float(text))


def _settings[T](kind: type[T], arguments: Arguments) -> T:
    return kind(
        **{
            field.name: getattr(arguments, field.name)
            for field in dataclasses.fields(kind)
        }
    )


def _raw_lines_path(spark: SparkSession, arguments: Arguments) -> str:
    if not arguments.csv:
        return arguments.lines
    if loading.load_exports(
        spark, arguments.lines, arguments.output, arguments.resume
    ).isEmpty():
        raise SystemExit(
            f"no export at {arguments.lines} has the required columns and any records"
        )
    return f"{arguments.output}/raw_lines"


def _prepare_orders(spark: SparkSession, arguments: Arguments) -> None:
    """Clean raw lines, split them by time and roll them up into orders."""
    settings = _settings(DataSettings, arguments)
    preparation.prepare_orders(
        spark,
        _raw_lines_path(spark, arguments),
        arguments.output,
        settings,
        arguments.resume,
    )


def _prepare_sequences(spark: SparkSession, arguments: Arguments) -> None:
    """Fit scaler and vocabulary and cut stored orders into sequences."""
    preparation.prepare_sequences(
        spark, arguments.orders, arguments.output, _settings(DataSettings, arguments)
    )


def _prepare_samples(spark: SparkSession, arguments: Arguments) -> None:
    """Encode and pad stored sequences into samples of one shape."""
    settings = _settings(DataSettings, arguments)
    preparation.prepare_samples(
        spark, arguments.sequences, arguments.vocabulary, arguments.output, settings
    )


def _prepare_features(spark: SparkSession, arguments: Arguments) -> None:
    """Store sequences as sparse vectors with their targets, for MLlib's learners."""
    settings = _settings(DataSettings, arguments)
    preparation.prepare_features(
        spark, arguments.sequences, arguments.vocabulary, arguments.output, settings
    )


def _bucket(spark: SparkSession, arguments: Arguments) -> None:
    """Store orders in buckets by customer, so that sequences are cut from them without a shuffle."""
    preparation.bucket_orders(
        spark, arguments.orders, arguments.output, arguments.buckets
    )


def _backtest(spark: SparkSession, arguments: Arguments) -> None:
    """Show how models that are refitted before each period do in it."""
    settings = _settings(DataSettings, arguments)
    backtest.backtest_retraining(
        spark, arguments.orders, arguments.output, arguments.period, settings=settings
    ).show()


def _judge(spark: SparkSession, arguments: Arguments) -> None:
    """Rank and judge predictions that come as one row per sample, model and product."""
    inspection.judge_scores(
        spark,
        arguments.scores,
        arguments.sequences,
        arguments.vocabulary,
        arguments.output,
    )


def _index(spark: SparkSession, arguments: Arguments) -> None:
    """Store sequences so that those of a customer or sample id are found without a full scan."""
    inspection.index_sequences(spark, arguments.sequences, arguments.output)


def _fetch(spark: SparkSession, arguments: Arguments) -> None:
    """Print the samples of some customers as JSON lines."""
    wanted = create_small_df(
        spark,
        [{"customer_id": customer} for customer in arguments.customers],
        "customer_id string",
    )
    vocabulary = Vocabulary(read_table(spark, arguments.vocabulary))
    samples = inspection.fetch_samples(
        read_table(spark, arguments.sequences), wanted, vocabulary
    )
    for (line,) in samples.selectExpr("to_json(struct(*))").toLocalIterator():
        print(line)


def _prepare(spark: SparkSession, arguments: Arguments) -> None:
    """Run all preparation, from raw lines to samples."""
    settings = _settings(DataSettings, arguments)
    lines_path = _raw_lines_path(spark, arguments)
    preparation.prepare_training_data(
        spark, lines_path, arguments.output, settings, arguments.resume
    )


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Go from raw lines to a trained model in OUTPUT/bundle."""
    settings = _settings(TrainSettings, arguments), _settings(DataSettings, arguments)
    paths = _raw_lines_path(spark, arguments), arguments.output
    run = training.train_from_lines(
        spark, *paths, *settings, arguments.resume, arguments.pause_after
    )
    if run.epochs.isEmpty() and arguments.pause_after != 0:
        raise SystemExit(
            "no customer has enough train orders for a sequence; try a lower --history-len"
        )


def _fit(spark: SparkSession, arguments: Arguments) -> None:
    """Fit the linear models on the sequences of a prepared folder."""
    tables = preparation.PreparedTables(spark, arguments.prepared)
    vocabulary = Vocabulary(tables.vocabulary.read())
    scaler = Scaler.from_table(tables.scaler.read())
    recipe = Recipe(arguments.inputs)
    settings = tables.settings()
    fitting.fit_bundle(
        tables.sequences.read(), vocabulary, scaler, arguments.bundle, recipe, settings
    )


def _cross_validate(spark: SparkSession, arguments: Arguments) -> None:
    """Choose how many lines of a basket the linear models read, by customers that they never saw."""
    paths = arguments.sequences, arguments.scaler, arguments.output
    cross_validate_slots(spark, *paths, arguments.slots, arguments.folds).show()


def _retrain(spark: SparkSession, arguments: Arguments) -> None:
    """Train a bundle's model on with newer orders, and replace it if that wins on their val split."""
    retrain_bundle(
        spark, arguments.bundle, arguments.orders, arguments.output, arguments.resume
    ).show()


def _evaluate(spark: SparkSession, arguments: Arguments) -> None:
    """Show a bundle's losses and hit rates per split."""
    forecasting.evaluate_bundle(
        spark, Bundle.load(spark, arguments.bundle), arguments.sequences
    ).show()


def _score(spark: SparkSession, arguments: Arguments) -> None:
    """Store a bundle's predictions for every sequence."""
    bundle = Bundle.load(spark, arguments.bundle)
    forecasting.score_sequences(
        spark, bundle, arguments.sequences, arguments.output, arguments.ranked
    )


def _forecast(spark: SparkSession, arguments: Arguments) -> None:
    """Store a bundle's forecast of each customer's next order."""
    forecasting.forecast_from_bundle(
        spark, arguments.bundle, arguments.orders, arguments.output
    )


def _check_forecasts(spark: SparkSession, arguments: Arguments) -> None:
    """Forecast from raw lines and set each forecast beside the order that later exports bring."""
    bundle = Bundle.load(spark, arguments.bundle)
    forecasting.forecast_and_evaluate(
        spark, bundle, arguments.lines, arguments.exports, arguments.output
    )


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Store one merged CSV file as a raw line table and report its control sums."""
    loading.load_merged_file(spark, arguments.file, arguments.output)


def _quarantine(spark: SparkSession, arguments: Arguments) -> None:
    """Store the raw lines that reach no order, with the reason."""
    loading.quarantine_lines(spark, arguments.lines, arguments.output)


def _append(spark: SparkSession, arguments: Arguments) -> None:
    """Append new exports to the raw line table in OUTPUT."""
    if arguments.start_from:
        loading.start_line_table(spark, arguments.start_from, arguments.output)
    loading.append_exports(spark, arguments.exports, arguments.output)


def _merge(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert new exports into the order table in OUTPUT."""
    if arguments.start_from:
        incremental.start_order_table(spark, arguments.start_from, arguments.output)
    incremental.merge_exports(spark, arguments.exports, arguments.output)


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Bring the sequences in OUTPUT up to date with its merged orders."""
    incremental.refresh_sequences(
        spark, arguments.scaler, arguments.output, _settings(DataSettings, arguments)
    )


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Append the clean lines of the exports that have arrived in a folder."""
    ingest_exports(
        spark, arguments.exports, arguments.output, arguments.every
    ).awaitTermination()


def _follow_sequences(spark: SparkSession, arguments: Arguments) -> None:
    """Cut the orders that have arrived in a folder of Parquet files into sequences."""
    orders = read_parquet_stream(spark, arguments.orders)
    scaler = Scaler.from_table(read_table(spark, arguments.scaler))
    follow_sequences(
        orders, scaler, arguments.output, arguments.history_len, arguments.every
    ).awaitTermination()


def _follow_forecasts(spark: SparkSession, arguments: Arguments) -> None:
    """Renew the forecasts of the customers whose orders have arrived in a folder; of all, if the bundle is new."""
    orders = read_parquet_stream(spark, arguments.orders)
    bundle = Bundle.load(spark, arguments.bundle)
    maintain_forecasts(
        orders, bundle, arguments.output, arguments.every
    ).awaitTermination()


def _monitor(spark: SparkSession, arguments: Arguments) -> None:
    """Count the predictions that have arrived in a folder into each model's weekly loss and hit rates."""
    scores = read_parquet_stream(spark, arguments.scores)
    paths = (arguments.sequences, arguments.vocabulary)
    monitor_models(
        scores, *paths, arguments.output, arguments.every, arguments.retries_within
    ).awaitTermination()
