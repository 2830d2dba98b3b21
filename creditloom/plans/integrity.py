"""Data quality checks for orphan records, duplicate rows and restated months in the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from creditloom.functions.names import Sql, literal
from creditloom.operators.columns import derive_columns, summarize, union_by_name
from creditloom.operators.distinct import count_distinct
from creditloom.session import create_local_dataframe
from creditloom.sources.schemas import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    BUREAU_LOAN_ID,
    LOAN_ID,
)

_LOAN_TABLES = {BUREAU_LOAN_ID: "bureau", LOAN_ID: "previous_application"}
# Maps each monthly balance or payment table to its loan foreign key.
_HISTORY_FOREIGN_KEYS = {
    "bureau_balance": BUREAU_LOAN_ID,
    "installments_payments": LOAN_ID,
    "pos_cash_balance": LOAN_ID,
    "credit_card_balance": LOAN_ID,
}
_MONTH = "months_balance"


def build_integrity_report(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``row_count`` and ``violations`` per table and check, including checks with no violations.

    'unknown_applicant' and 'unknown_loan' count orphan rows, 'repeated_row' counts exact duplicates,
    and 'restated_month' counts additional distinct versions of the same loan and month.
    """
    histories = {
        name: df for name, df in inputs.items() if name not in APPLICATION_TABLES
    }
    applicant_histories = {
        name: df for name, df in histories.items() if APPLICANT_ID in df.columns
    }
    checks = [(name, "unknown_applicant") for name in applicant_histories]
    applicants = union_by_name(
        inputs[name].select(APPLICANT_ID) for name in APPLICATION_TABLES
    )
    results = [
        _count_orphans(
            applicant_histories, applicants, APPLICANT_ID, "unknown_applicant"
        )
    ]

    for loan_id, parent in _LOAN_TABLES.items():
        children = {
            name: inputs[name]
            for name, key in _HISTORY_FOREIGN_KEYS.items()
            if key == loan_id
        }
        checks += [(name, "unknown_loan") for name in children]
        results.append(
            _count_orphans(children, inputs[parent], loan_id, "unknown_loan")
        )

    for name, loan_id in _HISTORY_FOREIGN_KEYS.items():
        # Both checks are differences between counts, computed by the sum in the final aggregation.
        distinct_rows = summarize(
            inputs[name], inputs[name].columns, {"_rows": "count(1)"}
        )
        violation_exprs = {"repeated_row": "_rows - 1"}
        if _MONTH in distinct_rows.columns:
            violation_exprs["restated_month"] = "1"
            month_counts = derive_columns(
                count_distinct(inputs[name], [loan_id], {"_months": _MONTH}),
                {"_rows": "0"},
            )
            results.append(
                _summarize_violations(
                    _with_table_name(month_counts, name), {"restated_month": "-_months"}
                )
            )
        checks += [(name, check) for check in violation_exprs]
        results.append(
            _summarize_violations(
                _with_table_name(distinct_rows, name), violation_exprs
            )
        )

    all_checks = create_local_dataframe(
        applicants.sparkSession, checks, "table_name string, check_name string"
    )
    agg_exprs = {
        "row_count": "coalesce(sum(row_count), 0)",
        "violations": "coalesce(sum(violations), 0)",
    }
    return summarize(
        union_by_name([all_checks, *results]), ["table_name", "check_name"], agg_exprs
    )


def _with_table_name(df: DataFrame, name: str) -> DataFrame:
    return derive_columns(df, {"table_name": literal(name)})


def _count_orphans(
    children: Mapping[str, DataFrame], parent_df: DataFrame, key: str, check: str
) -> DataFrame:
    """Count rows with no matching parent, pre-aggregating so the join sees one row per table and key."""
    child_keys = union_by_name(
        _with_table_name(df.select(key), name) for name, df in children.items()
    )
    counts = summarize(child_keys, ["table_name", key], {"_rows": "count(1)"})
    parent_keys = parent_df.selectExpr(key, "true AS _known").distinct()
    return _summarize_violations(
        counts.join(parent_keys, key, "left"), {check: "if(_known, 0, _rows)"}
    )


def _summarize_violations(
    counts: DataFrame, violation_exprs: Mapping[str, Sql]
) -> DataFrame:
    agg_exprs = {
        "row_count": "sum(_rows)",
        **{check: f"sum({sql})" for check, sql in violation_exprs.items()},
    }
    totals = summarize(counts, ["table_name"], agg_exprs)
    return totals.unpivot(
        ["table_name", "row_count"], list(violation_exprs), "check_name", "violations"
    )
