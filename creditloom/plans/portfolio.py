"""Portfolio-level reports on default rates, credit history coverage and debt exposure."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.arithmetic import clip_at_zero, safe_divide
from creditloom.functions.conditions import null_safe_not_equals
from creditloom.functions.names import quote
from creditloom.operators.columns import (
    derive_columns,
    alias_expressions,
    summarize,
    to_long,
    union_by_name,
)
from creditloom.operators.joins import join_all
from creditloom.plans import application, bureau, cards, previous
from creditloom.sources.schemas import APPLICANT_ID, TARGET

MISSING_CATEGORY = "(missing)"


def default_rate_by_segment(applicants: DataFrame) -> DataFrame:
    """Compute applicant counts and default rates for each value of each categorical column and each age band."""
    segments = {
        name: f"coalesce({quote(name)}, '{MISSING_CATEGORY}')"
        for name in application.get_categorical_columns(applicants)
    }
    segments["age_range"] = f"string({application.AGE_RANGE})"
    keys = ["column_name", "category"]
    return _compute_default_rates(to_long(applicants, [TARGET], segments, *keys), keys)


def history_coverage(
    applicants: DataFrame, histories: Mapping[str, DataFrame]
) -> DataFrame:
    """Count applicants and defaults by history coverage, with a boolean column named after each history table."""
    bits = {name: 1 << index for index, name in enumerate(histories)}
    presence = union_by_name(
        history.selectExpr(APPLICANT_ID, f"{bits[name]} AS _bit")
        for name, history in histories.items()
    )
    coverage = applicants.join(
        summarize(presence, [APPLICANT_ID], {"_bits": "bit_or(_bit)"}),
        APPLICANT_ID,
        "left",
    )
    flags = {name: f"(coalesce(_bits, 0) & {bit}) != 0" for name, bit in bits.items()}
    return _compute_default_rates(derive_columns(coverage, flags), list(flags))


def compute_total_exposure(
    applicants: DataFrame,
    bureau_loans: DataFrame,
    previous_applications: DataFrame,
    payments: DataFrame,
    statements: DataFrame,
) -> DataFrame:
    """Compute each applicant's total debt and debt-to-income ratio across active bureau loans, active loans and cards."""
    # Exclude revolving loans to avoid double counting: their debt is already the card balance.
    active_loans = previous_applications.where(previous.IS_ACTIVE).where(
        null_safe_not_equals("name_contract_type", "Revolving loans")
    )
    outstanding = clip_at_zero("amt_credit - coalesce(amt_payment, 0)")
    debts = [
        summarize(
            bureau_loans.where(bureau.IS_ACTIVE),
            [APPLICANT_ID],
            {"bureau_debt": "sum(amt_credit_sum_debt)"},
        ),
        summarize(
            previous.with_repayments(active_loans, payments),
            [APPLICANT_ID],
            {"loan_debt": f"sum({outstanding})"},
        ),
        cards.aggregate_by_card(statements, [], {"card_debt": "sum(last_balance)"}),
    ]
    debt_exprs = {
        name: f"coalesce({name}, 0)"
        for name in ("bureau_debt", "loan_debt", "card_debt")
    }
    total_debt = " + ".join(debt_exprs.values())
    report_exprs = {
        **debt_exprs,
        "total_debt": total_debt,
        "debt_to_income": safe_divide(total_debt, "amt_income_total"),
    }
    return join_all(applicants, debts, APPLICANT_ID).selectExpr(
        APPLICANT_ID, *alias_expressions(report_exprs)
    )


def approx_monthly_counts(*balances: DataFrame) -> DataFrame:
    """Estimate each month's distinct loans, borrowers and late borrowers with HyperLogLog sketches.

    A sketch with 2^14 registers has a standard error of 0.8%, regardless of row count.
    """
    id_exprs = {
        "loans": "sk_id_prev",
        "borrowers": APPLICANT_ID,
        "late_borrowers": f"if(sk_dpd > 0, {APPLICANT_ID}, NULL)",
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_sketch_agg({expr}, 14))"
        for name, expr in id_exprs.items()
    }
    return summarize(
        union_by_name(balances),
        ["months_balance"],
        {"row_count": "count(1)", **estimates},
    )


def _compute_default_rates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_exprs = {
        "labelled": f"count({TARGET})",
        "unlabelled": f"count(1) - count({TARGET})",
        "defaults": f"count_if({TARGET} = 1)",
        "default_rate": f"try_divide(count_if({TARGET} = 1), count({TARGET}))",
    }
    return summarize(df, keys, agg_exprs)
