"""Materialized intermediate tables (blocks) used to assemble the feature matrix.

Each raw history table is aggregated once, and shared intermediate results are persisted for reuse. Blocks have no
cross-applicant dependencies, so a restart reuses completed blocks, and blocks from multiple exports can be unioned.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from creditloom.operators.columns import union_by_name
from creditloom.plans import application, bureau, cards, installments, pos, previous
from creditloom.session import run_actions_concurrently
from creditloom.sources.schemas import APPLICATION_TABLES
from creditloom.storage import StageCache

_BUREAU_TABLES = ["bureau", "bureau_balance"]
_PREVIOUS = "previous_application"
_PAYMENTS = "installments_payments"
_POS = "pos_cash_balance"
_CARDS = "credit_card_balance"


class Blocks(NamedTuple):
    """Intermediate feature tables. ``bureau_loans`` has one row per loan; the others have one row per applicant."""

    applicants: DataFrame
    previous_shares: DataFrame
    pos: DataFrame
    pos_shares: DataFrame
    cards: DataFrame
    bureau_loans: DataFrame
    bureau: DataFrame
    previous: DataFrame
    payments: DataFrame

    @classmethod
    def stacked(cls, export_blocks: Sequence["Blocks"]) -> "Blocks":
        """Union the blocks of multiple exports. The exports must not share any applicants or loans."""
        return cls(*map(union_by_name, zip(*export_blocks)))


def materialize_blocks(inputs: Mapping[str, DataFrame], cache: StageCache) -> Blocks:
    """Build the blocks concurrently from the eight input tables, reusing any already in ``cache``."""

    def build_applicants() -> DataFrame:
        cleaned_df = application.applicants(
            *(inputs[name] for name in APPLICATION_TABLES)
        )
        return application.drop_unused_columns(
            application.with_row_level_features(cleaned_df)
        )

    def build_bureau_blocks() -> list[DataFrame]:
        loans = cache.table(
            "bureau_loans",
            _BUREAU_TABLES,
            lambda: bureau.reported_loans(*map(inputs.get, _BUREAU_TABLES)),
        )
        return [
            loans,
            cache.table(
                "bureau", _BUREAU_TABLES, lambda: bureau.build_applicant_features(loans)
            ),
        ]

    def build_payment_blocks() -> list[DataFrame]:
        previous_applications = inputs.get(_PREVIOUS)
        payments = inputs.get(_PAYMENTS)
        loan_partials = cache.table(
            "loan_payments", [_PAYMENTS], lambda: installments.loan_parts(payments)
        )
        return run_actions_concurrently(
            cache.spark,
            lambda: cache.table(
                "previous",
                [_PREVIOUS, _PAYMENTS],
                lambda: previous.statistics(previous_applications, loan_partials),
            ),
            lambda: cache.table(
                "payments",
                [_PAYMENTS],
                lambda: installments.features(payments, parts=loan_partials),
            ),
        )

    *independent_blocks, bureau_blocks, payment_blocks = run_actions_concurrently(
        cache.spark,
        lambda: cache.table("applicants", APPLICATION_TABLES, build_applicants),
        lambda: cache.table(
            "previous_shares",
            [_PREVIOUS],
            lambda: previous.category_shares(inputs[_PREVIOUS]),
        ),
        lambda: cache.table("pos", [_POS], lambda: pos.statistics(inputs[_POS])),
        lambda: cache.table(
            "pos_shares", [_POS], lambda: pos.build_category_share_maps(inputs[_POS])
        ),
        lambda: cache.table("cards", [_CARDS], lambda: cards.features(inputs[_CARDS])),
        build_bureau_blocks,
        build_payment_blocks,
    )
    return Blocks(*independent_blocks, *bureau_blocks, *payment_blocks)
