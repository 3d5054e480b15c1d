"""Churn and retention jobs on Spark. Each command stores its tables under --workspace."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.catalog import get_named_queries
from lapsewatch.features.items import build_item_catalog
from lapsewatch.ledger.labels import get_label_period_purchases
from lapsewatch.plans import campaign, churn, ledger, monitoring, names, ranking, report
from lapsewatch.plans.models import score_customers
from lapsewatch.plans.offline import PHASES, OfflineRun
from lapsewatch.plans.retrieval import window_candidates
from lapsewatch.plans.update import update_actions
from lapsewatch.ranking.prompts import rerank_prompts
from lapsewatch.serving.tiers import DEPLOYED_MODEL, select_live_scores
from lapsewatch.settings import DEFAULTS, Settings
from lapsewatch.sources.exports import read_exports, watch_exports
from lapsewatch.sources.scratch import materialize
from lapsewatch.sources.tables import (
    read_table_from_path,
    table_path,
    read_table_stream,
)
from lapsewatch.sources.workspace import MissingTableError, Workspace
from lapsewatch.streaming import ledger as ledger_streams
from lapsewatch.streaming import requests as request_streams

log = logging.getLogger("lapsewatch")

EXIT_DRIFT = 1
EXIT_MISSING_INPUT = 3
EXIT_FAILURE = 4
STREAMS = ("exports", "totals", "quality", "requests")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or _create_spark_session(args.command)
        return (
            args.run(Workspace(spark, args.workspace), _load_settings(args), args) or 0
        )
    except MissingTableError as error:
        log.error("%s", error)
        return EXIT_MISSING_INPUT
    except Exception:
        # An uncaught exception exits with code 1, which a scheduler would mistake for EXIT_DRIFT.
        log.exception("%s failed", args.command)
        return EXIT_FAILURE


def _create_spark_session(command: str) -> SparkSession:
    # Capturing the Python call site of every column would make plans several times slower to build.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return builder.appName(f"lapsewatch {command}").getOrCreate()


def _ingest(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Load CSV exports into a typed table and quarantine malformed rows."""
    ledger.ingest_exports(workspace, args.exports)


def _labels(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Clean the ledger and label churn in rolling windows."""
    ledger.label_customers(workspace, _read_raw_ledger(workspace, args), settings)


def _retrain(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Label the ledger (phase 1) and retrain the stacked classifier (phase 2)."""
    raw_df = None if args.phase == "2" else _read_raw_ledger(workspace, args)
    churn.retrain(workspace, raw_df, args.phase, settings)


def _offline(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Run one or all pipeline phases, from the ledger to retention actions and the report."""
    pipeline = OfflineRun(workspace, _resolve_ledger_path(args), settings, args.csv)
    if args.phase == "all":
        pipeline.run_all(args.resume)
    else:
        pipeline.run(args.phase)


def _drift(workspace: Workspace, settings: Settings, args: Namespace) -> int:
    """Report drift between two Parquet feature tables; exit with code 1 if drift is detected."""
    reference_df, current_df = map(
        workspace.spark.read.parquet, (args.reference, args.current)
    )
    report_df = monitoring.check_drift(workspace, reference_df, current_df)
    return EXIT_DRIFT if report_df.first().dataset_drift else 0


def _retrain_on_drift(
    workspace: Workspace, settings: Settings, args: Namespace
) -> None:
    """Retrain and replace the stored scores only if the stored features have drifted."""
    log.info("%s", monitoring.retrain_on_drift(workspace, settings).first())


def _merge(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Merge CSV exports into the clean table (built from the ledger if missing); refresh labels."""
    if not workspace.has(names.CLEAN_LINES):
        ledger.label_customers(workspace, _read_raw_ledger(workspace, args), settings)
    ledger.merge_exports(
        workspace, read_exports(workspace.spark, args.exports), settings
    )
    ledger.refresh_labels(workspace, settings)


def _update(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Refresh the labels, features, drift report, classifier and actions after a merge."""
    update_actions(workspace, _load_item_vectors(workspace, args), settings)


def _score(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Score every customer with the three stored churn models."""
    as_of = args.date or ledger.read_last_day(workspace) + timedelta(days=1)
    score_customers(workspace, ledger.read_clean_lines(workspace)[0], as_of, settings)


def _train_ranker(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Train and store a ranker on the candidates and churn scores of the validation window."""
    scores_df = select_live_scores(
        read_table_from_path(workspace.spark, args.scores, "model_scores"),
        args.model,
        "val",
    )
    candidates_df = window_candidates(
        workspace, _load_item_vectors(workspace, args), "val", settings
    )
    ranking.train_ranker(workspace, materialize(candidates_df), scores_df, settings)


def _rerank(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Rerank a Parquet table of candidates with the stored ranker and churn scores."""
    live_scores_df = report.stack_live_scores(workspace)
    ranking.rerank(
        workspace,
        workspace.spark.read.parquet(args.candidates),
        live_scores_df,
        settings,
    )


def _train_factors(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Fit and store customer and product latent factors on purchases from the train window."""
    lines_df, windows = ledger.read_clean_lines(workspace, settings)
    ranking.train_factors(
        workspace, get_label_period_purchases(lines_df, windows.only("train")), settings
    )


def _score_pairs(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Score a Parquet table of customer-product pairs with the stored latent factors."""
    model = ranking.stored_factors(workspace)
    workspace.write(
        names.PAIR_SCORES, model.score(workspace.spark.read.parquet(args.pairs))
    )


def _locate(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Print the directories that make up the latest version of a stored table, model or report."""
    latest_version = workspace.version(args.name)
    for version_number, _ in latest_version.notes.get("earlier", []):
        print(workspace.path(args.name, version_number))
    print(latest_version.folder)


def _tiers(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Upsert the stored risk tiers from one scoring run."""
    scores_df = read_table_from_path(workspace.spark, args.scores, "model_scores")
    campaign.upsert_tiers(
        workspace, select_live_scores(scores_df, args.model, args.window), settings
    )


def _answer(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Serve the recommendation requests in a Parquet table."""
    requests_df = read_table_from_path(
        workspace.spark, args.requests, "recommend_requests"
    )
    handler = (
        campaign.answer_requests_ranked if args.ranked else campaign.answer_requests
    )
    handler(workspace, requests_df, _load_serving_tables(workspace, args), settings)


def _answer_reranked(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Serve requests from the stored candidates, applying a logged LLM ranking when requested."""
    campaign.answer_requests_from_candidates(
        workspace,
        read_table_from_path(workspace.spark, args.requests, "recommend_requests"),
        report.stack_live_scores(workspace),
        workspace.read(names.CANDIDATES),
        ranking.reply_log(workspace).read(),
        settings,
    )


def _health(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Check that the scores, vectors and invoice lines required for serving are available."""
    _load_serving_tables(workspace, args).check()


def _prompts(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Build and store LLM prompts for reranking each customer's candidates."""
    lines_df, _ = ledger.read_clean_lines(workspace)
    prompts_df = rerank_prompts(
        lines_df, build_item_catalog(lines_df), workspace.read(names.CANDIDATES)
    )
    workspace.write(names.RERANK_PROMPTS, prompts_df)


def _log_replies(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Add a table of LLM replies to the reply log."""
    ranking.log_replies(
        workspace, read_table_from_path(workspace.spark, args.replies, "rerank_replies")
    )


def _stream(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Stream new files from a directory, resuming from the last checkpoint."""
    spark = workspace.spark
    trigger_interval = args.every
    files_per_batch = args.files_per_batch
    if args.kind == "exports":
        lines_df = watch_exports(spark, args.folder, files_per_batch)
        query = ledger_streams.clean_exports(
            workspace, lines_df, trigger_interval, settings
        )
    elif args.kind == "requests":
        requests_df = read_table_stream(
            spark, args.folder, "recommend_requests", files_per_batch
        )
        serving_tables = _load_serving_tables(workspace, args)
        query = request_streams.answer_requests(
            workspace, requests_df, serving_tables, trigger_interval, settings
        )
    elif args.kind == "totals":
        raw_df = read_table_stream(spark, args.folder, "invoice_lines", files_per_batch)
        query = ledger_streams.customer_totals(
            workspace, raw_df, trigger_interval, settings
        )
    else:
        raw_df = read_table_stream(spark, args.folder, "invoice_lines", files_per_batch)
        query = ledger_streams.monitor_quality(workspace, raw_df, trigger_interval)
    query.awaitTermination()


def _query(workspace: Workspace, settings: Settings, args: Namespace) -> None:
    """Run a named query on a data directory with default settings and store its result."""
    workspace.write(
        args.name, get_named_queries()[args.name](workspace.spark, args.data)
    ).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapsewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, reads_ledger: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_arg = subparser.add_argument
        add_arg(
            "--workspace", required=True, help="folder of the stored tables and reports"
        )
        add_arg("--settings", help="TOML file that overrides default settings")
        add_arg(
            "--horizon-days",
            type=int,
            help="days without a purchase that count as churn",
        )
        add_arg("--window-count", type=int, help="number of rolling windows")
        if reads_ledger:
            add_arg(
                "--ledger",
                help="raw ledger (default: invoice_lines.parquet in the workspace)",
            )
            add_arg(
                "--csv",
                action="store_true",
                help="the ledger is a folder of CSV exports",
            )
        return add_arg

    serving_help = "data folder to answer from (default: the workspace's own models)"
    vectors_help = "Parquet table of product vectors (default: the workspace's own)"
    add_command("ingest", _ingest)("exports", help="CSV export, or folder of them")
    add_command("labels", _labels, reads_ledger=True)
    add_arg = add_command("retrain", _retrain, reads_ledger=True)
    add_arg("--phase", choices=churn.RETRAINING_PHASES, default="all")
    add_arg = add_command("offline", _offline, reads_ledger=True)
    add_arg("--phase", choices=[*PHASES, "all"], default="all")
    add_arg("--resume", action="store_true", help="skip the phases that are finished")
    add_arg = add_command("drift", _drift)
    add_arg("reference", help="feature table that the model was trained on")
    add_arg("current", help="feature table to check")
    add_command("retrain-on-drift", _retrain_on_drift)
    add_command("merge", _merge, reads_ledger=True)(
        "exports", help="CSV export, or folder of them"
    )
    add_command("update", _update)("--vectors", help=vectors_help)
    add_arg = add_command("score", _score)
    add_arg(
        "--date",
        type=date.fromisoformat,
        help="first day to predict (default: after the last)",
    )
    add_arg = add_command("train-ranker", _train_ranker)
    add_arg("scores", help="Parquet table of model scores")
    add_arg("--model", default=DEPLOYED_MODEL)
    add_arg("--vectors", help=vectors_help)
    add_command("rerank", _rerank)("candidates")
    add_command("train-factors", _train_factors)
    add_command("score-pairs", _score_pairs)("pairs")
    add_command("locate", _locate)("name")
    add_arg = add_command("tiers", _tiers)
    add_arg("scores", help="Parquet table of model scores")
    add_arg("--model", default=DEPLOYED_MODEL)
    add_arg("--window", default="test")
    add_arg = add_command("answer", _answer)
    add_arg("requests")
    add_arg(
        "--ranked",
        action="store_true",
        help="order by the stored ranker and prepare prompts",
    )
    add_arg("--data", help=serving_help)
    add_command("answer-reranked", _answer_reranked)("requests")
    add_command("health", _health)("--data", help=serving_help)
    add_command("prompts", _prompts)
    add_command("log-replies", _log_replies)("replies", help="Parquet table of replies")
    add_arg = add_command("stream", _stream)
    add_arg("kind", choices=STREAMS)
    add_arg("folder")
    add_arg("--every", help="keep running at this interval, such as '1 minute'")
    add_arg("--files-per-batch", type=int)
    add_arg("--data", help=serving_help)
    add_arg = add_command("query", _query)
    add_arg(
        "name", choices=get_named_queries(), metavar="name", help="one of: %(choices)s"
    )
    add_arg("--data", required=True, help="folder of the input tables")
    return parser


def _load_settings(args: Namespace) -> Settings:
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
    overrides = {"horizon_days": args.horizon_days, "window_count": args.window_count}
    return replace(
        settings,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _resolve_ledger_path(args: Namespace) -> str:
    return args.ledger or table_path(args.workspace, "invoice_lines")


def _read_raw_ledger(workspace: Workspace, args: Namespace) -> DataFrame:
    return ledger.read_ledger(workspace, _resolve_ledger_path(args), args.csv)


def _load_item_vectors(workspace: Workspace, args: Namespace) -> DataFrame:
    if args.vectors:
        return read_table_from_path(workspace.spark, args.vectors, "item_vectors")
    return workspace.read(names.ITEM_VECTORS)


def _load_serving_tables(
    workspace: Workspace, args: Namespace
) -> campaign.ServingTables:
    if args.data:
        return campaign.ServingTables.from_data(workspace.spark, args.data)
    return campaign.ServingTables.from_workspace(workspace)
