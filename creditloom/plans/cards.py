"""Features of monthly credit card statements."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import safe_divide
from creditloom.functions.conditions import flag
from creditloom.functions.names import Sql
from creditloom.functions.ordering import double_to_sortable_long, pack_rank_and_id
from creditloom.operators.aggregate import Segment, aggregate, get_output_names
from creditloom.operators.columns import derive_columns, select_columns
from creditloom.operators.ordered import get_latest_rows
from creditloom.operators.rollup import finalize_partials, compute_partials
from creditloom.sources.schemas import APPLICANT_ID, LOAN_ID

CARD_KEYS = (APPLICANT_ID, LOAN_ID)
# Columns that describe a card's state. Order matters: they are also the sort key for its statements.
STATEMENT_COLUMNS = (
    "months_balance",
    "amt_balance",
    "amt_credit_limit_actual",
    "sk_dpd",
)

MONTH_METRICS: dict[str, Sql] = {
    "limit_use": safe_divide("amt_balance", "amt_credit_limit_actual"),
    "payment_div_min": safe_divide("amt_payment_current", "amt_inst_min_regularity"),
    "drawing_limit_ratio": safe_divide(
        "amt_drawings_atm_current", "amt_credit_limit_actual"
    ),
    "late_payment": flag("sk_dpd > 0"),
}

# Feature definitions: the aggregations applied to each monthly column, per card segment.
OVERALL_SEGMENTS = [
    Segment(
        "cc_",
        {
            "amt_balance": ["max"],
            "amt_credit_limit_actual": ["max"],
            "amt_drawings_atm_current": ["max", "sum"],
            "amt_drawings_current": ["max", "sum"],
            "amt_drawings_pos_current": ["max", "sum"],
            "amt_inst_min_regularity": ["max", "mean"],
            "amt_payment_total_current": ["max", "mean", "sum", "var"],
            "amt_total_receivable": ["max", "mean"],
            "cnt_drawings_atm_current": ["max", "mean", "sum"],
            "cnt_drawings_current": ["max", "mean", "sum"],
            "cnt_drawings_pos_current": ["mean"],
            "late_payment": ["max", "sum"],
            "limit_use": ["max", "mean"],
            "months_balance": ["min"],
            "payment_div_min": ["min", "mean"],
            "sk_dpd": ["max", "mean", "sum"],
            "sk_dpd_def": ["max", "sum"],
        },
    )
]

# Aggregations over the full history of cards with a recent statement. These share the prefix "ins_" with
# the instalment features, whose lookback windows are 36 and 60 months.
RECENT_SEGMENTS = [
    Segment(
        f"ins_{months}m_",
        {
            "amt_balance": ["max", "mean"],
            "cnt_drawings_atm_current": ["mean"],
            "limit_use": ["max", "mean"],
            "sk_dpd": ["max", "sum"],
        },
        f"last_month >= {-months}",
    )
    for months in (12, 24, 48)
]

LAST_BALANCE: dict[str, Sql] = {
    "cc_last_amt_balance_mean": "avg(last_balance)",
    "cc_last_amt_balance_max": "max(last_balance)",
}

# If a month has multiple statements, the tie is broken by the highest balance.
_CARD_STATE: dict[str, Sql] = {
    "last_month": "max(months_balance)",
    "last_balance": f"max_by(amt_balance, {pack_rank_and_id('months_balance', double_to_sortable_long('amt_balance'))})",
}


def with_month_metrics(statements: DataFrame) -> DataFrame:
    """Add utilization, payment-to-minimum and ATM-to-limit ratios and a late flag, and fix a misspelled column name."""
    return derive_columns(statements, MONTH_METRICS).withColumnRenamed(
        "amt_recivable", "amt_receivable"
    )


def build_overall_features(statements: DataFrame) -> DataFrame:
    """Aggregate all monthly card statements per applicant."""
    return aggregate(with_month_metrics(statements), [APPLICANT_ID], OVERALL_SEGMENTS)


def aggregate_by_card(
    statements: DataFrame,
    segments: Sequence[Segment],
    extra_aggs: Mapping[str, Sql] | None = None,
) -> DataFrame:
    """Aggregate statements per card, then per applicant. Expressions may use ``last_month`` and ``last_balance``."""
    card_partials = compute_partials(
        with_month_metrics(statements), CARD_KEYS, segments, _CARD_STATE
    )
    return finalize_partials(card_partials, [APPLICANT_ID], segments, extra_aggs)


def features(statements: DataFrame) -> DataFrame:
    """Build all 58 card features, one row per applicant with a card."""
    aggregated_df = aggregate_by_card(
        statements, [*OVERALL_SEGMENTS, *RECENT_SEGMENTS], LAST_BALANCE
    )
    return select_columns(
        aggregated_df,
        [
            APPLICANT_ID,
            *get_output_names(OVERALL_SEGMENTS),
            *LAST_BALANCE,
            *get_output_names(RECENT_SEGMENTS),
        ],
    )


def latest_statements(statements: DataFrame) -> DataFrame:
    """Return each card's latest statement with its credit utilization. Supports streaming DataFrames."""
    latest_df = get_latest_rows(
        select_columns(statements, [*CARD_KEYS, *STATEMENT_COLUMNS]),
        CARD_KEYS,
        STATEMENT_COLUMNS,
    )
    return derive_columns(latest_df, {"limit_use": MONTH_METRICS["limit_use"]})
