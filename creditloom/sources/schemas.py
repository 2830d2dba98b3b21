"""Schemas for the lender's source tables.

There are no dates: ``days_*`` and ``months_balance`` are offsets from the applicant's current
application, and more negative values are older.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_ID = "sk_id_curr"
LOAN_ID = "sk_id_prev"
BUREAU_LOAN_ID = "sk_id_bureau"
TARGET = "target"

APPLICATION_TABLES = ("application_train", "application_test")

# The source systems write this value in day-offset columns when the date is missing.
MISSING_DATE_SENTINEL = 365243

DOCUMENT_FLAGS = tuple(f"flag_document_{number}" for number in range(2, 22))
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Counts and binary flags for the household, contact details, social circle and bureau enquiries.
BACKGROUND_COUNT_COLUMNS = (
    "cnt_children",
    "cnt_fam_members",
    "hour_appr_process_start",
    "flag_emp_phone",
    "flag_mobil",
    "flag_cont_mobile",
    "flag_email",
    "flag_phone",
    "reg_region_not_live_region",
    "reg_region_not_work_region",
    "reg_city_not_work_city",
    "obs_30_cnt_social_circle",
    "obs_60_cnt_social_circle",
    "amt_req_credit_bureau_day",
    "amt_req_credit_bureau_mon",
    "amt_req_credit_bureau_year",
)

# Statistics for the applicant's building. Most have average, median and mode columns.
_BUILDING_MEASURES = (
    "basementarea",
    "commonarea",
    "elevators",
    "floorsmin",
    "landarea",
    "livingapartments",
    "nonlivingapartments",
    "nonlivingarea",
    "years_build",
)
BUILDING_STAT_COLUMNS = (
    *(
        f"{measure}_{stat}"
        for measure in _BUILDING_MEASURES
        for stat in ("avg", "medi", "mode")
    ),
    "livingarea_medi",
    "livingarea_mode",
    "years_beginexpluatation_avg",
    "years_beginexpluatation_mode",
    "entrances_mode",
)

_ID = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(*column_groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in column_groups
            for name in names.split()
        ]
    )


_APPLICATION_FIELDS = (
    (
        _TEXT,
        "name_contract_type code_gender flag_own_car name_type_suite name_income_type name_education_type",
    ),
    (
        _TEXT,
        "name_family_status name_housing_type occupation_type organization_type weekday_appr_process_start",
    ),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price"),
    (_INT, "days_birth days_employed days_id_publish days_last_phone_change"),
    (_DOUBLE, "own_car_age"),
    (_DOUBLE, " ".join(EXTERNAL_SCORES)),
    (_INT, " ".join(DOCUMENT_FLAGS)),
    (_TEXT, "flag_own_realty"),
    (_INT, " ".join(BACKGROUND_COUNT_COLUMNS)),
    (_DOUBLE, " ".join(BUILDING_STAT_COLUMNS)),
    (_TEXT, "wallsmaterial_mode housetype_mode fondkapremont_mode emergencystate_mode"),
)

INPUT_SCHEMAS = {
    "application_train": _build_schema(
        (_ID, APPLICANT_ID), (_INT, TARGET), *_APPLICATION_FIELDS
    ),
    "application_test": _build_schema((_ID, APPLICANT_ID), *_APPLICATION_FIELDS),
    "bureau": _build_schema(
        (_ID, f"{BUREAU_LOAN_ID} {APPLICANT_ID}"),
        (_TEXT, "credit_active credit_type"),
        (_INT, "days_credit days_credit_enddate days_enddate_fact days_credit_update"),
        (
            _DOUBLE,
            "amt_credit_sum amt_credit_sum_debt amt_credit_sum_overdue amt_credit_max_overdue amt_annuity",
        ),
    ),
    "bureau_balance": _build_schema(
        (_ID, BUREAU_LOAN_ID), (_INT, "months_balance"), (_TEXT, "status")
    ),
    "previous_application": _build_schema(
        (_ID, f"{LOAN_ID} {APPLICANT_ID}"),
        (
            _TEXT,
            "name_contract_status name_contract_type channel_type name_type_suite name_yield_group",
        ),
        (_TEXT, "product_combination name_product_type name_client_type"),
        (
            _DOUBLE,
            "amt_application amt_credit amt_annuity amt_down_payment rate_down_payment amt_goods_price",
        ),
        (_INT, "cnt_payment hour_appr_process_start days_decision"),
        (
            _INT,
            "days_first_drawing days_first_due days_last_due_1st_version days_last_due days_termination",
        ),
    ),
    "pos_cash_balance": _build_schema(
        (_ID, f"{APPLICANT_ID} {LOAN_ID}"),
        (_INT, "months_balance"),
        (_TEXT, "name_contract_status"),
        (_INT, "cnt_instalment cnt_instalment_future sk_dpd sk_dpd_def"),
    ),
    "installments_payments": _build_schema(
        (_ID, f"{APPLICANT_ID} {LOAN_ID}"),
        (_INT, "num_instalment_number days_instalment days_entry_payment"),
        (_DOUBLE, "amt_instalment amt_payment"),
    ),
    "credit_card_balance": _build_schema(
        (_ID, f"{APPLICANT_ID} {LOAN_ID}"),
        (_INT, "months_balance"),
        (_DOUBLE, "amt_balance amt_credit_limit_actual"),
        (
            _DOUBLE,
            "amt_drawings_atm_current amt_drawings_pos_current amt_drawings_current",
        ),
        (
            _DOUBLE,
            "amt_inst_min_regularity amt_payment_current amt_payment_total_current",
        ),
        (_DOUBLE, "amt_recivable amt_total_receivable"),
        (
            _INT,
            "cnt_drawings_atm_current cnt_drawings_pos_current cnt_drawings_current sk_dpd sk_dpd_def",
        ),
    ),
}

SCHEMAS = {
    **INPUT_SCHEMAS,
    "bureau_csv_lines": _build_schema(
        (_ID, "line_id"), (_TEXT, "file_name"), (_INT, "line_no"), (_TEXT, "line_text")
    ),
}
