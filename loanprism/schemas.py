"""Explicit schemas for the input and stored tables. Schema inference is not used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
PERCENT = DecimalType(5, 2)
PROBABILITY = DecimalType(5, 4)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Applicant record fields, in the order they appear on each line of an applicant file.
APPLICANT_FIELDS: dict[str, DataType] = {
    "checking_status": TEXT,
    "duration_months": INT,
    "credit_history": TEXT,
    "purpose": TEXT,
    "credit_amount": INT,
    "savings_account": TEXT,
    "employment_since": TEXT,
    "installment_rate": INT,
    "personal_status": TEXT,
    "other_debtors": TEXT,
    "residence_since": INT,
    "property": TEXT,
    "age": INT,
    "other_installments": TEXT,
    "housing": TEXT,
    "existing_credits": INT,
    "job": TEXT,
    "liable_people": INT,
    "telephone": TEXT,
    "foreign_worker": TEXT,
    "default_label": INT,
}
CODED_FIELDS = tuple(
    name for name, data_type in APPLICANT_FIELDS.items() if data_type == TEXT
)
INTEGER_FIELDS = tuple(
    name for name, data_type in APPLICANT_FIELDS.items() if data_type == INT
)
NUMERIC_ATTRIBUTES = tuple(name for name in INTEGER_FIELDS if name != "default_label")

APPLICANTS = _schema(applicant_id=LONG, submitted_at=TIMESTAMP, **APPLICANT_FIELDS)

APPLICANT_LINES = _schema(
    line_id=LONG, source_file=TEXT, received_at=TIMESTAMP, line_text=TEXT
)

CODE_BOOK = _schema(code=TEXT, attribute_name=TEXT, label=TEXT)

LOANS = _schema(
    loan_id=LONG,
    member_id=LONG,
    loan_amount=MONEY,
    funded_amount=MONEY,
    term=TEXT,
    interest_rate=PERCENT,
    installment=INT,
    grade=TEXT,
    sub_grade=TEXT,
    employment_length=TEXT,
    home_ownership=TEXT,
    annual_income=MONEY,
    verification_status=TEXT,
    issue_date=DateType(),
    loan_status=TEXT,
    purpose=TEXT,
    dti=PERCENT,
    delinq_2yrs=INT,
    open_accounts=INT,
    total_accounts=INT,
    revolving_balance=MONEY,
    revolving_util=PERCENT,
)

RISK_SCORES = _schema(
    loan_id=LONG, default_probability=PROBABILITY, risk_tier=TEXT, scored_at=TIMESTAMP
)

SCORE_FEED = StructType([StructField("score_id", LONG), *RISK_SCORES])

STATUS_UPDATES = _schema(
    update_id=LONG, loan_id=LONG, loan_status=TEXT, changed_at=TIMESTAMP
)

HOLDOUT_PREDICTIONS = _schema(
    loan_id=LONG, run_id=LONG, model_name=TEXT, probability=DOUBLE, is_default=INT
)

SAVED_MODEL = _schema(feature=TEXT, category=TEXT, weight=DOUBLE)

TABLES = {
    "applicant_lines": APPLICANT_LINES,
    "applicants": APPLICANTS,
    "code_book": CODE_BOOK,
    "loans": LOANS,
    "risk_scores": RISK_SCORES,
    "score_feed": SCORE_FEED,
    "status_updates": STATUS_UPDATES,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "saved_model": SAVED_MODEL,
}
