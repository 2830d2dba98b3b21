"""Synthetic input tables covering nulls, zeros, ties, sentinel values, duplicates and near-identical strings."""

import random
from typing import Any

from pyspark.sql.types import DoubleType, StringType, StructField

from creditloom.sources.schemas import (
    APPLICANT_ID,
    BUREAU_LOAN_ID,
    LOAN_ID,
    MISSING_DATE_SENTINEL,
    SCHEMAS,
    TARGET,
)

_EXTREME_IDS = [-(2**63), -1, 0, 2**53 + 1, 2**63 - 1]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "XNA",
    "xna",
    "a b",
    "A_b",
    "café",
    "café",
    'x,"y"',
    "it's \\n ${x}",
    "a\nb",
]
_TYPICAL_STRINGS = {
    "code_gender": ["F", "M"],
    "credit_active": ["Active", "Closed", "Sold", "active", "Active "],
    "credit_type": [
        "Consumer credit",
        "Credit card",
        "Mortgage",
        "Car loan",
        "Microloan",
    ],
    "status": ["0", "1", "2", "3", "4", "5", "C", "X", "c"],
    "name_contract_status": [
        "Approved",
        "Approved",
        "approved",
        "Refused",
        "Active",
        "Completed",
        "Canceled",
    ],
    "name_contract_type": [
        "Cash loans",
        "Consumer loans",
        "Revolving loans",
        "cash loans",
    ],
}
_HORIZON_BOUNDARIES = [-180, -181, -360, -361, -720, -1080, -1081, -1800, -1801]
_DAYS = [
    MISSING_DATE_SENTINEL,
    MISSING_DATE_SENTINEL,
    0,
    5,
    -1,
    -30,
    -31,
    -37,
    -45,
    *_HORIZON_BOUNDARIES,
    -2500,
]
_TYPICAL_NUMBERS = {
    TARGET: [0, 0, 1],
    "months_balance": [0, -1, -12, -13, -24, -25, -48, -49, -60, -70, -80, -90],
    "num_instalment_number": [0, 1, 2, 3],
    "days_birth": [0, -9854, -9855, -14600, -14601, -23725, -36135],
    "amt_income_total": [
        0.0,
        90_000.0,
        120_000.5,
        150_000.0,
        19_999_999.0,
        20_000_000.0,
    ],
}
# These amounts sum without floating-point error in any order, so a zero total is exactly zero in every engine.
_AMOUNTS = [0.0, 0.0, -40.25, 0.5, 40.25, 100.0, 100.0, 2_500.75, 1_000_000.0]
_NON_NULL_COLUMNS = (TARGET, "months_balance", "num_instalment_number")

# Raw CSV lines, most of them intentionally malformed.
_BUREAU_CSV_LINES = [
    "SK_ID_BUREAU,SK_ID_CURR",
    "1,1,Active,Mortgage,-10,5,,99,100.5,50,0,,1",
    "1,1,Active,Mortgage,-10,5,,99,100.5,50,0,,1",
    '2,2,"Sold, ""twice""","",-10,5,,,1,2,3,4,5',
    "900,3, Closed ,Car loan,-2147483648,2147483647,,-5,-0.25,007,,,",
    "900,3,Closed,Car loan,,,,-6,,,,,",
    "901,3,Closed,Car loan,2147483648,,,,,,,,",
    "902,3,Closed,Car loan,1.0,,,,,,,,",
    "903,3,Closed,Car loan,,,,,1e3,.5,5.,+5, 5",
    "9223372036854775808,3,,,,,,,,,,,",
    ",3,Closed,Car loan,,,,,,,,,",
    '904,3,"Closed,Car loan,,,,,,,,,',
    '905,3,Clo"sed,Car loan,,,,,,,,,',
    "906,3,Closed,Car loan,,,,,,,,,,",
    '907,3,"' + '""x' * 10_000 + '",,,,,,,,,,',
    "908,3",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict[str, Any]]]:
    """Generate all input tables. One applicant and one loan account for a third of each history; some loans have two applicants."""
    rng = random.Random(seed)
    ids = [*range(1, 116), *_EXTREME_IDS]

    def sample_skewed_id() -> int:
        return 1 if rng.random() < 1 / 3 else rng.choice([*ids, 777])

    def generate_row(table_name: str, **overrides: int) -> dict[str, Any]:
        return {
            field.name: _value(rng, field) for field in SCHEMAS[table_name]
        } | overrides

    applicant_by_loan = {loan_id: sample_skewed_id() for loan_id in [*ids, 777]}

    def generate_history(table_name: str, size: int) -> list[dict[str, Any]]:
        loan_ids = [sample_skewed_id() for _ in range(size)]
        rows = [
            generate_row(
                table_name,
                **{
                    LOAN_ID: loan_id,
                    APPLICANT_ID: (
                        applicant_by_loan[loan_id] if rng.random() < 0.95 else 2
                    ),
                },
            )
            for loan_id in loan_ids
        ]
        return rows + rows[::9]

    balance_rows = [
        generate_row("bureau_balance", **{BUREAU_LOAN_ID: sample_skewed_id()})
        for _ in range(250)
    ]
    return {
        "application_train": [
            generate_row("application_train", **{APPLICANT_ID: key})
            for key in ids
            if key % 4
        ],
        "application_test": [
            generate_row("application_test", **{APPLICANT_ID: key})
            for key in ids
            if not key % 4
        ],
        "bureau": [
            generate_row(
                "bureau", **{BUREAU_LOAN_ID: key, APPLICANT_ID: sample_skewed_id()}
            )
            for key in ids
        ],
        "bureau_balance": balance_rows + balance_rows[::9],
        "previous_application": [
            generate_row(
                "previous_application",
                **{LOAN_ID: key, APPLICANT_ID: applicant_by_loan[key]},
            )
            for key in ids
        ],
        "pos_cash_balance": generate_history("pos_cash_balance", 500),
        "installments_payments": generate_history("installments_payments", 600),
        "credit_card_balance": generate_history("credit_card_balance", 400),
        "bureau_csv_lines": [
            {
                "line_id": line_no,
                "file_name": "first.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for line_no, text in enumerate(_BUREAU_CSV_LINES, 1)
        ],
    }


def _value(rng: random.Random, field: StructField) -> Any:
    if field.name not in _NON_NULL_COLUMNS and rng.random() < 0.12:
        return None
    if isinstance(field.dataType, StringType):
        return rng.choice(
            _EDGE_CASE_STRINGS
            if rng.random() < 0.15
            else _TYPICAL_STRINGS.get(field.name, ["usual"])
        )
    if field.name in _TYPICAL_NUMBERS:
        return rng.choice(_TYPICAL_NUMBERS[field.name])
    if isinstance(field.dataType, DoubleType):
        return (
            rng.choice(_AMOUNTS)
            if field.name.startswith("amt_")
            else rng.randrange(9) / 8
        )
    if field.name.startswith("days_"):
        return rng.choice([-(2**31), 2**31 - 1] if rng.random() < 0.02 else _DAYS)
    return rng.choice(
        [0, 0, 1] if field.name.startswith("flag_") else [0, 0, 1, 6, 12, 127]
    )
