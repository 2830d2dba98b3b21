"""Streaming jobs that read Parquet files from a landing directory (``inbox``) and return their sink table.

By default a job processes all new files and terminates; with a trigger ``interval`` such as '1 minute'
it keeps running. When restarted with the same ``output_dir``, it resumes from its checkpoint.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from creditloom.functions.names import Sql
from creditloom.jobs.inputs import read_labelled_applicants
from creditloom.model.saved_model import DefaultModel
from creditloom.model.settings import FULL, TreeSettings
from creditloom.operators.columns import select_columns
from creditloom.plans import cards
from creditloom.plans.installments import INSTALMENT_KEYS
from creditloom.session import create_local_dataframe
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import APPLICANT_ID
from creditloom.sources.tables import read_tables
from creditloom.storage import join_path, exists, write_table
from creditloom.streaming import features, scoring
from creditloom.streaming.sinks import (
    append_micro_batches,
    append_stream,
    upsert_stream,
)
from creditloom.streaming.sources import FILES_PER_BATCH, read_parquet_stream


def follow_payment_features(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each applicant's repayment features as payments arrive."""
    running_totals = features.compute_running_payment_features(
        read_parquet_stream(spark, inbox, "installments_payments", files_per_batch)
    )
    return _upsert_stream(
        running_totals,
        join_path(output_dir, "payment_features"),
        [APPLICANT_ID],
        interval,
    )


def follow_instalment_shortfalls(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a table of underpaid instalments, deleting rows once later payments settle them."""
    balances = features.compute_instalment_balances(
        read_parquet_stream(spark, inbox, "installments_payments", files_per_batch)
    )
    return _upsert_stream(
        balances,
        join_path(output_dir, "shortfalls"),
        INSTALMENT_KEYS,
        interval,
        features.IS_SETTLED,
    )


def follow_card_statements(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest statement per card, handling arbitrarily late and out-of-order data."""
    latest_statements = cards.latest_statements(
        read_parquet_stream(spark, inbox, "credit_card_balance", files_per_batch)
    )
    return _upsert_stream(
        latest_statements,
        join_path(output_dir, "latest_statements"),
        cards.CARD_KEYS,
        interval,
    )


def enrich_new_applications(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Clean incoming applications and enrich them with each applicant's history from ``data_dir``."""
    folder = join_path(output_dir, "enriched_applications")
    histories = read_tables(spark, data_dir, "bureau", "previous_application")
    profile = write_table(
        features.build_history_profile(*histories), folder, "history_profile"
    )
    applications = read_parquet_stream(
        spark, inbox, "application_test", files_per_batch
    )
    enrich = partial(features.enrich_applications, profile=profile)
    table_path, checkpoint_path = _paths(folder)
    append_micro_batches(
        applications, enrich, table_path, checkpoint_path, interval
    ).awaitTermination()
    return _read_append_sink(spark, table_path, enrich(applications).schema)


def score_new_applications(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    settings: TreeSettings = FULL,
) -> DataFrame:
    """Score applications as they arrive. The first run trains the model on ``data_dir``; later runs reuse it."""
    folder = join_path(output_dir, "application_scores")
    model_folder = join_path(folder, "model")
    if not DefaultModel.is_saved(spark, model_folder):
        scoring.train_application_model(
            read_labelled_applicants(spark, data_dir), settings, model_folder
        )
    model = DefaultModel.load(spark, model_folder)
    scores = scoring.score_applications(
        read_parquet_stream(spark, inbox, "application_test", files_per_batch), model
    )
    table_path, checkpoint_path = _paths(folder)
    append_stream(scores, table_path, checkpoint_path, interval).awaitTermination()
    return _read_append_sink(spark, table_path, scores.schema)


def _paths(folder: str) -> tuple[str, str]:
    return join_path(folder, "table"), join_path(folder, "checkpoint")


def _upsert_stream(
    changes: DataFrame,
    folder: str,
    keys: Sequence[str],
    interval: str | None,
    delete_where: Sql | None = None,
) -> DataFrame:
    table_path, checkpoint_path = _paths(folder)
    table = KeyedTable(changes.sparkSession, table_path, changes.schema, keys)
    upsert_stream(
        changes, table, checkpoint_path, delete_where, interval
    ).awaitTermination()
    return table.read()


def _read_append_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return select_columns(spark.read.schema(schema).parquet(path), schema.names)
