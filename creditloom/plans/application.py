"""Features of the current loan application."""

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from creditloom.functions.arithmetic import product, safe_divide, weighted_sum
from creditloom.functions.conditions import bucketize, null_safe_not_equals, flag
from creditloom.functions.names import Sql, quote
from creditloom.functions.ordering import pack_rank_and_id
from creditloom.functions.rowwise import (
    row_kurtosis,
    row_max,
    row_mean,
    row_median,
    row_min,
    row_sum,
    row_variance,
)
from creditloom.operators.columns import (
    derive_columns,
    find_columns,
    select_columns,
    sentinels_to_null,
    summarize,
    union_by_name,
)
from creditloom.operators.encode import apply_label_codes, fit_label_codes
from creditloom.operators.group_statistics import with_group_statistics
from creditloom.operators.quantiles import approx_quantiles
from creditloom.sources.schemas import (
    APPLICANT_ID,
    BACKGROUND_COUNT_COLUMNS,
    BUILDING_STAT_COLUMNS,
    DOCUMENT_FLAGS,
    EXTERNAL_SCORES,
    MISSING_DATE_SENTINEL,
    TARGET,
)

# Incomes at or above this threshold are treated as data entry errors.
INCOME_OUTLIER_THRESHOLD = 20_000_000
SENTINEL_VALUES = {"days_employed": MISSING_DATE_SENTINEL, "days_last_phone_change": 0}
# Upper bounds, in years, of age bands 1 to 5.
AGE_BAND_UPPER_BOUNDS = (27, 40, 50, 65, 99)

# Input columns with no predictive value. The document flags are still used for the document count.
_INFORMATIVE_DOCUMENTS = ("flag_document_3", "flag_document_8", "flag_document_18")
UNUSED_DOCUMENT_FLAGS = tuple(
    name for name in DOCUMENT_FLAGS if name not in _INFORMATIVE_DOCUMENTS
)
UNUSED_INPUTS = (
    "flag_own_realty",
    "housetype_mode",
    "fondkapremont_mode",
    "emergencystate_mode",
    *BACKGROUND_COUNT_COLUMNS,
    *BUILDING_STAT_COLUMNS,
)

AGE_RANGE = bucketize("days_birth / -365", AGE_BAND_UPPER_BOUNDS)

EXTERNAL_SCORE_FEATURES: dict[str, Sql] = {
    "ext_sources_prod": product(EXTERNAL_SCORES),
    "ext_sources_weighted": weighted_sum(
        {"ext_source_1": 2, "ext_source_2": 1, "ext_source_3": 3}
    ),
    "ext_sources_min": row_min(EXTERNAL_SCORES),
    "ext_sources_max": row_max(EXTERNAL_SCORES),
    "ext_sources_mean": row_mean(EXTERNAL_SCORES),
    "ext_sources_nanmedian": row_median(EXTERNAL_SCORES),
    "ext_sources_var": row_variance(EXTERNAL_SCORES),
}

RATIO_FEATURES: dict[str, Sql] = {
    "credit_to_annuity_ratio": safe_divide("amt_credit", "amt_annuity"),
    "credit_to_goods_ratio": safe_divide("amt_credit", "amt_goods_price"),
    "annuity_to_income_ratio": safe_divide("amt_annuity", "amt_income_total"),
    "credit_to_income_ratio": safe_divide("amt_credit", "amt_income_total"),
    "income_to_employed_ratio": safe_divide("amt_income_total", "days_employed"),
    "income_to_birth_ratio": safe_divide("amt_income_total", "days_birth"),
    "employed_to_birth_ratio": safe_divide("days_employed", "days_birth"),
    "id_to_birth_ratio": safe_divide("days_id_publish", "days_birth"),
    "car_to_birth_ratio": safe_divide("own_car_age", "days_birth"),
    "car_to_employed_ratio": safe_divide("own_car_age", "days_employed"),
    "phone_to_birth_ratio": safe_divide("days_last_phone_change", "days_birth"),
}

PEER_KEYS = (
    "organization_type",
    "name_education_type",
    "occupation_type",
    "code_gender",
    "age_range",
)
PEER_FEATURES = {
    "group_ext_sources_median": ("ext_sources_mean", "median"),
    "group_ext_sources_std": ("ext_sources_mean", "std"),
    "group_income_mean": ("amt_income_total", "mean"),
    "group_income_std": ("amt_income_total", "std"),
    "group_credit_to_annuity_mean": ("credit_to_annuity_ratio", "mean"),
    "group_credit_to_annuity_std": ("credit_to_annuity_ratio", "std"),
    "group_credit_mean": ("amt_credit", "mean"),
    "group_annuity_mean": ("amt_annuity", "mean"),
    "group_annuity_std": ("amt_annuity", "std"),
}


def applicants(*applications: DataFrame) -> DataFrame:
    """Union application tables, drop invalid rows and replace sentinel values with nulls.

    Rows with a null gender are kept. Rows with gender 'XNA' or a null or outlier income are dropped.
    """
    is_valid = f"{null_safe_not_equals('code_gender', 'XNA')} AND amt_income_total < {INCOME_OUTLIER_THRESHOLD}"
    return sentinels_to_null(
        union_by_name(applications).where(is_valid), SENTINEL_VALUES
    )


def build_document_and_age_expressions(cleaned_df: DataFrame) -> dict[str, Sql]:
    """Build expressions for the age band and row-wise statistics of numeric '*flag_doc*' columns (case-insensitive)."""
    flag_columns = [
        quote(name)
        for name in find_columns(cleaned_df, of_type=NumericType)
        if "flag_doc" in name.lower()
    ]
    return {
        "document_count": row_sum(flag_columns),
        "new_doc_kurt": row_kurtosis(flag_columns),
        "age_range": AGE_RANGE,
    }


def with_row_level_features(cleaned_df: DataFrame) -> DataFrame:
    """Add features that depend only on the application row. Supports streaming DataFrames."""
    return derive_columns(
        cleaned_df,
        build_document_and_age_expressions(cleaned_df)
        | EXTERNAL_SCORE_FEATURES
        | RATIO_FEATURES,
    )


def with_peer_features(features_df: DataFrame) -> DataFrame:
    """Add group statistics by ``PEER_KEYS``, computed over both labelled and unlabelled applicants."""
    return with_group_statistics(features_df, PEER_KEYS, PEER_FEATURES)


def estimated_peer_medians(features_df: DataFrame) -> DataFrame:
    """Approximate each peer group's median score and income with quantile sketches, in one pass without sorting."""
    aggregations = {
        "applicants": "count(1)",
        "ext_sources_median": f"{approx_quantiles('ext_sources_mean', [0.5])}[0]",
        "income_median": f"{approx_quantiles('amt_income_total', [0.5])}[0]",
    }
    return summarize(
        features_df.dropna(subset=list(PEER_KEYS)), PEER_KEYS, aggregations
    )


def drop_unused_columns(df: DataFrame) -> DataFrame:
    """Drop the input columns that the model does not use."""
    return select_columns(
        df, find_columns(df, exclude=[*UNUSED_INPUTS, *UNUSED_DOCUMENT_FLAGS])
    )


def get_categorical_columns(df: DataFrame) -> list[str]:
    """Return the names of the categorical (string) columns."""
    return find_columns(df, of_type=StringType)


def category_codes(cleaned_df: DataFrame) -> DataFrame:
    """Fit label codes for each string column in order of first appearance: labelled rows first, then by ID."""
    return fit_label_codes(
        cleaned_df,
        get_categorical_columns(cleaned_df),
        pack_rank_and_id(flag(f"{TARGET} IS NULL"), APPLICANT_ID),
    )


def encode(features_df: DataFrame, codes: DataFrame) -> DataFrame:
    """Drop unused columns and label-encode the categorical ones. ID and target come first, then categorical columns."""
    selected_df = drop_unused_columns(features_df)
    categorical_columns = get_categorical_columns(selected_df)
    leading_columns = [
        *(name for name in (APPLICANT_ID, TARGET) if name in selected_df.columns),
        *categorical_columns,
    ]
    return select_columns(
        apply_label_codes(selected_df, codes, categorical_columns),
        [*leading_columns, *find_columns(selected_df, exclude=leading_columns)],
    )


def features(cleaned_df: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Build the numeric application feature table. If ``codes`` is omitted, fit label codes on the input."""
    codes = category_codes(drop_unused_columns(cleaned_df)) if codes is None else codes
    return encode(with_peer_features(with_row_level_features(cleaned_df)), codes)
