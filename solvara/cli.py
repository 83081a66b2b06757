"""Command-line interface: one subcommand per job, plus ``analyse`` for the built-in analyses."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from solvara.jobs import (
    backtest,
    balancing,
    cleaning_rules,
    exploration,
    loading,
    merging,
    recalibration,
    retraining,
    scoring,
    screening,
    study,
    training_sets,
)
from solvara.models.classifiers import get_classifier, get_study_classifiers
from solvara.models.preparation import InsufficientRowsError
from solvara.operators.moments import compute_moments
from solvara.operators.statements import get_labelled_statements
from solvara.plans.catalogue import ANALYSES
from solvara.session import create_session
from solvara.sources.tables import read_table
from solvara.sources.versions import publish, read_published
from solvara.sources.yearly_csv import write_yearly_csv
from solvara.streaming import extracts, filings, scores
from solvara.streaming.runner import RunOptions, read_file_stream

DISPLAY_DECIMALS = 6

# Readers for commands whose output is updated incrementally rather than published as a full snapshot.
_READERS = {
    "merge": merging.read_merged,
    "stream-load": partial(extracts.read_loaded, table="ledger"),
    "stream-clean": filings.read_cleaned,
    "stream-upsert": filings.read_upserted,
    "stream-monitor": filings.read_monitor,
    "stream-score": filings.read_scores,
    "stream-match": filings.read_matches,
    "stream-confusion": scores.read_daily_confusion,
    "stream-auc": scores.read_running_auc,
}


def _parse_fraction(text: str) -> float:
    if not 0 < float(text) <= 1:
        raise argparse.ArgumentTypeError("must be above 0 and at most 1")
    return float(text)


_ARGUMENTS = {
    "extracts": {"help": "folder of yearly CSV extracts"},
    "tables": {"help": "folder of Parquet input tables"},
    "feed": {"help": "folder in which the stream's files arrive"},
    "outcomes": {"help": "folder in which outcome reports arrive"},
    "output": {"help": "folder for the results"},
    "study": {"help": "output folder of a study"},
    "model": {"help": "output folder of fit-linear"},
    "maps": {"help": "output folder of fit-rates"},
    "table": {"help": "folder of a published table"},
    "analysis": {
        "choices": ANALYSES,
        "metavar": "analysis",
        "help": "one of the names listed below",
    },
    "--of": {
        "choices": _READERS,
        "help": "the table is the output folder of this command",
    },
    "--output": {
        "help": "publish the result in this folder, and keep side tables and progress under work/ in it"
    },
    "--models": {
        "nargs": "+",
        "choices": [classifier.name for classifier in get_study_classifiers()],
        "default": [classifier.name for classifier in get_study_classifiers()],
        "help": "the classifiers to tune (default: all)",
    },
    "--recall": {
        "type": _parse_fraction,
        "help": "balance with approximate neighbours, aiming at this share of the true ones",
    },
    "--interval": {
        "help": "keep running with a batch this often, e.g. '5 minutes' (default: catch up and end)"
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many result rows to print (default: %(default)s)",
    },
}


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the yearly_ratios table as yearly CSV extracts."""
    write_yearly_csv(read_table(spark, args.tables, "yearly_ratios"), args.output)


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile missing values, class balance and the ratios of bankrupt firms."""
    return exploration.explore(spark, args.extracts, args.output)[
        "class_shares"
    ].orderBy("rank")


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a cleaned yearly_ratios table, dropping empty, constant and sparse ratios."""
    return screening.screen(
        read_table(spark, args.tables, "yearly_ratios"), args.output
    ).filter("verdict != 'keep'")


def _balance(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the scaled statements, oversampled with synthetic rows to balance the classes."""
    balanced_df = balancing.write_balanced_statements(
        read_table(spark, args.tables, "yearly_ratios"), args.output, args.recall
    )
    return (
        balanced_df.groupBy("label", "is_synthetic")
        .count()
        .orderBy("label", "is_synthetic")
    )


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, impute, split, scale, balance and reduce the extracts into train and test sets."""
    datasets = training_sets.prepare(spark, args.extracts, args.output, args.recall)
    return datasets.missing_counts().orderBy(F.desc("n_missing"))


def _run_study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune, evaluate and rank the classifiers, and save the best model. Rerun to resume."""
    classifiers = [get_classifier(name) for name in args.models]
    return study.run_study(spark, args.extracts, args.output, classifiers, args.recall)


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the filings table with a study's best model."""
    return scoring.score_filings(
        read_table(spark, args.tables, "filings"), args.study, args.output
    )


def _explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the three ratios that increase each filing's score most under a study's best model."""
    return scoring.explain_filings(
        read_table(spark, args.tables, "filings"), args.study, args.output
    )


def _compare_cleaning(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the study under two cleaning rules: treat only a literal 0 as missing, or keep all zeros."""
    classifiers = [get_classifier(name) for name in args.models]
    return cleaning_rules.compare_cleaning_rules(
        spark, args.extracts, args.output, classifiers, args.recall
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay filings and outcomes with monthly retraining, and evaluate each month's scores."""
    tables = (
        read_table(spark, args.tables, name)
        for name in ("yearly_ratios", "filings", "outcomes")
    )
    return backtest.backtest(*tables, args.output)["monthly_quality"].orderBy("month")


def _fit_rates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each logged model's calibration map from score to observed bankruptcy rate."""
    return recalibration.write_calibration_maps(
        read_table(spark, args.tables, "score_log"), args.output
    )


def _recalibrate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Recalibrate the score_log table with the calibration maps from fit-rates."""
    return publish(
        recalibration.recalibrate(
            read_table(spark, args.tables, "score_log"), args.maps
        ),
        args.output,
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rerun a study with filings and outcomes merged in, and promote its best model if it beats the current one."""
    tables = (
        read_table(spark, args.tables, name)
        for name in ("yearly_ratios", "filings", "outcomes")
    )
    return retraining.retrain(
        *tables, args.study, [get_classifier(name) for name in args.models], args.recall
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files of any layout into one table, and quarantine invalid lines."""
    return (
        loading.load_folder(spark, args.extracts, args.output)
        .groupBy("year_no")
        .count()
        .orderBy("year_no")
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the filings table into the stored table of cleaned statements."""
    tables = (
        read_table(spark, args.tables, name) for name in ("yearly_ratios", "filings")
    )
    return merging.merge_into_history(*tables, args.output)


def _fit_linear(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and store the logistic model that stream-score applies."""
    if not scoring.fit_and_save_linear_model(
        read_table(spark, args.tables, "yearly_ratios"), args.output
    ):
        raise InsufficientRowsError(
            "The history needs both bankrupt and surviving statements."
        )


def _analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in analysis on the input tables."""
    analysis = ANALYSES[args.analysis]
    available_options = {
        "work_dir": args.output and f"{args.output}/work",
        "recall": args.recall,
    }
    options = {
        name: available_options[name]
        for name in inspect.signature(analysis).parameters
        if name in available_options
    }
    result = analysis(spark, args.tables, **options)
    return publish(result, args.output) if args.output else result


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the current rows of a stored table."""
    return _READERS.get(args.of, read_published)(spark, args.table)


def _stream_load(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Ingest each incoming CSV file exactly once and record it in a ledger."""
    return extracts.start_loading(
        spark, args.feed, args.output, RunOptions(args.interval)
    )


def _stream_clean(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Clean incoming filings and append each exactly once."""
    return filings.start_cleaning(
        read_file_stream(spark, args.feed, "filings"),
        args.output,
        RunOptions(args.interval),
    )


def _stream_upsert(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Upsert each statement's latest ratios from incoming filings."""
    return filings.start_upserting(
        read_file_stream(spark, args.feed, "filings"),
        args.output,
        RunOptions(args.interval),
    )


def _stream_monitor(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Monitor the ratios of incoming filings for monthly drift from the historical baseline."""
    baseline_moments = compute_moments(
        get_labelled_statements(read_table(spark, args.tables, "yearly_ratios"))
    )
    stream_df = read_file_stream(spark, args.feed, "filings")
    return filings.start_monitoring(
        stream_df, baseline_moments, args.output, RunOptions(args.interval)
    )


def _stream_score(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Score incoming filings with the model from fit-linear."""
    stream_df = read_file_stream(spark, args.feed, "filings")
    return filings.start_scoring(
        stream_df, args.model, args.output, RunOptions(args.interval)
    )


def _stream_match(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Join the filings stream with the outcome reports stream."""
    streams = read_file_stream(spark, args.feed, "filings"), read_file_stream(
        spark, args.outcomes, "outcomes"
    )
    return filings.start_matching(*streams, args.output, RunOptions(args.interval))


def _stream_confusion(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Update each model's daily confusion matrix as scores are logged."""
    stream_df = read_file_stream(spark, args.feed, "score_log")
    return scores.start_daily_confusion(
        stream_df, args.output, RunOptions(args.interval)
    )


def _stream_auc(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Track each model's ROC AUC as scores are logged."""
    return scores.start_running_auc(
        read_file_stream(spark, args.feed, "score_log"),
        args.output,
        RunOptions(args.interval),
    )


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "export": (_export, ["tables", "output"]),
    "explore": (_explore, ["extracts", "output", "--rows"]),
    "screen": (_screen, ["tables", "output", "--rows"]),
    "balance": (_balance, ["tables", "output", "--recall", "--rows"]),
    "prepare": (_prepare, ["extracts", "output", "--recall", "--rows"]),
    "study": (_run_study, ["extracts", "output", "--models", "--recall", "--rows"]),
    "score": (_score, ["tables", "study", "output", "--rows"]),
    "explain": (_explain, ["tables", "study", "output", "--rows"]),
    "compare-cleaning": (
        _compare_cleaning,
        ["extracts", "output", "--models", "--recall", "--rows"],
    ),
    "backtest": (_backtest, ["tables", "output", "--rows"]),
    "fit-rates": (_fit_rates, ["tables", "output", "--rows"]),
    "recalibrate": (_recalibrate, ["tables", "maps", "output", "--rows"]),
    "retrain": (_retrain, ["tables", "study", "--models", "--recall", "--rows"]),
    "load": (_load, ["extracts", "output", "--rows"]),
    "merge": (_merge, ["tables", "output", "--rows"]),
    "fit-linear": (_fit_linear, ["tables", "output"]),
    "analyse": (_analyse, ["analysis", "tables", "--output", "--recall", "--rows"]),
    "show": (_show, ["table", "--of", "--rows"]),
    "stream-load": (_stream_load, ["feed", "output", "--interval"]),
    "stream-clean": (_stream_clean, ["feed", "output", "--interval"]),
    "stream-upsert": (_stream_upsert, ["feed", "output", "--interval"]),
    "stream-monitor": (_stream_monitor, ["feed", "tables", "output", "--interval"]),
    "stream-score": (_stream_score, ["feed", "model", "output", "--interval"]),
    "stream-match": (_stream_match, ["feed", "outcomes", "output", "--interval"]),
    "stream-confusion": (_stream_confusion, ["feed", "output", "--interval"]),
    "stream-auc": (_stream_auc, ["feed", "output", "--interval"]),
}


def _get_help_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="solvara", description="Bankruptcy-risk analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_help_summary(handler),
            description=_get_help_summary(handler),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.choices["analyse"].epilog = "\n".join(
        f"{name}\n    {_get_help_summary(analysis)}"
        for name, analysis in ANALYSES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result with doubles rounded, and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("solvara").setLevel(logging.INFO)
    try:
        result = args.run(create_session(), args)
    except (
        AnalysisException,
        FileNotFoundError,
        OverflowError,
        InsufficientRowsError,
    ) as error:
        print(f"solvara: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        rounded_cols = {
            name: F.round(name, DISPLAY_DECIMALS)
            for name, dtype in result.dtypes
            if dtype == "double"
        }
        result.withColumns(rounded_cols).show(args.rows, truncate=40)
    return 0
