"""The default code book, used for applicant files that do not include one."""

from pyspark.sql import DataFrame, SparkSession

from loanprism.schemas import CODE_BOOK
from loanprism.sources.literals import literal_table

# Code-to-label mappings for the 13 categorical applicant attributes. Labels are grouping keys in reports and
# their sort order determines the models' encoding, so their exact spelling matters.
STANDARD_CODES = {
    "checking_status": {
        "A11": "< 0 DM",
        "A12": "0-200 DM",
        "A13": ">= 200 DM",
        "A14": "no account",
    },
    "credit_history": {
        "A30": "no credits taken",
        "A31": "all paid at this bank",
        "A32": "existing paid duly",
        "A33": "delay in past",
        "A34": "critical/other credits",
    },
    "purpose": {
        "A40": "car (new)",
        "A41": "car (used)",
        "A42": "furniture/equipment",
        "A43": "radio/television",
        "A44": "domestic appliances",
        "A45": "repairs",
        "A46": "education",
        "A48": "retraining",
        "A49": "business",
        "A410": "others",
    },
    "savings_account": {
        "A61": "< 100 DM",
        "A62": "100-500 DM",
        "A63": "500-1000 DM",
        "A64": ">= 1000 DM",
        "A65": "unknown/no savings",
    },
    "employment_since": {
        "A71": "unemployed",
        "A72": "< 1 year",
        "A73": "1-4 years",
        "A74": "4-7 years",
        "A75": ">= 7 years",
    },
    "personal_status": {
        "A91": "male: divorced/separated",
        "A92": "female: divorced/married",
        "A93": "male: single",
        "A94": "male: married/widowed",
        "A95": "female: single",
    },
    "other_debtors": {"A101": "none", "A102": "co-applicant", "A103": "guarantor"},
    "property": {
        "A121": "real estate",
        "A122": "life insurance/savings",
        "A123": "car/other",
        "A124": "unknown/no property",
    },
    "other_installments": {"A141": "bank", "A142": "stores", "A143": "none"},
    "housing": {"A151": "rent", "A152": "own", "A153": "free"},
    "job": {
        "A171": "unemployed/unskilled non-resident",
        "A172": "unskilled resident",
        "A173": "skilled employee",
        "A174": "management/self-employed",
    },
    "telephone": {"A191": "none", "A192": "yes"},
    "foreign_worker": {"A201": "yes", "A202": "no"},
}


def standard_code_book(spark: SparkSession) -> DataFrame:
    entries = [
        (code, attribute, label)
        for attribute, labels in STANDARD_CODES.items()
        for code, label in labels.items()
    ]
    return literal_table(spark, entries, CODE_BOOK)
