"""Small tables of edge cases: nulls, ties, duplicates, hot keys, extreme values and unusual text.

All data is synthetic, including the deliberately corrupted lines and codes.
"""

import math
from random import Random

from loanprism.schemas import APPLICANT_FIELDS, CODED_FIELDS
from loanprism.sources.code_book import STANDARD_CODES
from tests.support import day

HOT_LOAN_ID = 1003

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "None",
    "none",
    "OWN",
    "own ",
    "éducation",
    "it's {x}",
    "x" * 5000,
    "～",
    "\U0001f697",
]
EDGE_CASE_CODES = [
    None,
    "",
    "A47",
    "a11",
    " A11",
    "A4",
    "A4100",
    "A152",
    "Ä11",
    "A11\t",
]
EDGE_CASE_INTEGERS = [None, 0, -1, -70_000, 65_535, 65_536, 999_999_999]
EDGE_CASE_TIERS = [None, "", "high", "High ", "Watch"]
EDGE_CASE_STATUSES = [None, "", "charged off", "Charged Off ", "Current"]
EDGE_CASE_PROBABILITIES = [
    None,
    math.nan,
    math.inf,
    -0.1,
    1.1,
    0.0,
    1.0,
    0.25,
    0.5,
    0.24996,
    0.49996,
    0.03125,
    5e-324,
]
EDGE_CASE_STORED_PROBABILITIES = [None, -1, 0, 0.25, 0.5, 0.9, 1, 1.0001, 9.9999]

# Use few distinct timestamps so that many rows tie; some fall on month boundaries.
EDGE_CASE_TIMESTAMPS = [
    None,
    day(-20_100.5),
    *map(day, (0, 10, 30.99999999, 31, 45, 58.99999999, 59, 121, 121.5, 160)),
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)

    def maybe_replace(value, edge_cases, rate=0.12):
        return rng.choice(edge_cases) if rng.random() < rate else value

    def random_label(attribute):
        return maybe_replace(
            rng.choice(list(STANDARD_CODES[attribute].values())), EDGE_CASE_TEXTS
        )

    def random_status():
        return maybe_replace(
            rng.choice(["Fully Paid", "Fully Paid", "Charged Off"]), EDGE_CASE_STATUSES
        )

    def random_loan_id():
        return HOT_LOAN_ID if rng.random() < 1 / 3 else rng.randrange(990, 1420)

    def with_duplicates(records):
        all_records = records + rng.choices(records, k=len(records) // 5)
        rng.shuffle(all_records)
        return all_records

    def make_applicant():
        codes = {
            name: maybe_replace(
                rng.choice(list(STANDARD_CODES[name])), EDGE_CASE_CODES, 0.04
            )
            for name in CODED_FIELDS
        }
        numbers = {
            name: maybe_replace(rng.randint(1, 9), EDGE_CASE_INTEGERS)
            for name in APPLICANT_FIELDS
        }
        return (
            numbers
            | codes
            | {"default_label": maybe_replace(rng.choice([1, 1, 2]), [None, 0, 3])}
        )

    def make_line():
        fields = [
            "" if value is None else str(value) for value in make_applicant().values()
        ]
        fields[4] = maybe_replace(
            fields[4],
            ["007", "-0", "+5", "1.0", "1e3", "-", "1234567890", "١٢", "5\n", "5\t"],
        )
        text = " ".join(fields)
        corrupted = [
            None,
            "",
            " ",
            " " * 20,
            f"{text} ",
            f"{text}\n",
            f"{text}\r",
            text[:30],
            f'"{text}"',
            text * 200,
        ]
        return maybe_replace(
            text, [*corrupted, text.replace(" ", ","), " ".join(APPLICANT_FIELDS)], 0.2
        )

    def make_loan(loan_id):
        return {
            "loan_id": loan_id,
            "member_id": loan_id - 999,
            "loan_amount": maybe_replace(
                rng.randint(25_000, 900_000) / 100, [None, 0, -800, 150_000]
            ),
            "term": maybe_replace("24 months", EDGE_CASE_TEXTS),
            "installment": maybe_replace(rng.randint(1, 4), [None], 0.04),
            "open_accounts": maybe_replace(rng.randint(1, 4), [None], 0.04),
            "grade": random_label("checking_status"),
            "sub_grade": random_label("credit_history"),
            "employment_length": random_label("employment_since"),
            "home_ownership": random_label("housing"),
            "purpose": random_label("purpose"),
            "loan_status": random_status(),
        }

    def make_score():
        return {
            "loan_id": random_loan_id(),
            "default_probability": maybe_replace(
                rng.randrange(0, 10_000, 125) / 10_000,
                EDGE_CASE_STORED_PROBABILITIES,
                0.25,
            ),
            "risk_tier": maybe_replace(
                rng.choice(["Low", "Medium", "High"]), EDGE_CASE_TIERS
            ),
            "scored_at": rng.choice(EDGE_CASE_TIMESTAMPS),
        }

    def make_status_update(update_id):
        changed_at = rng.choice(EDGE_CASE_TIMESTAMPS)
        return {
            "update_id": update_id,
            "loan_id": random_loan_id(),
            "loan_status": random_status(),
            "changed_at": changed_at,
        }

    def generate_predictions(run_id, models, probability_fn, default_rate):
        for loan_id in range(990, 1190):
            outcome = int(rng.random() < default_rate)
            for model in models:
                yield {
                    "loan_id": loan_id,
                    "run_id": run_id,
                    "model_name": model,
                    "probability": probability_fn(outcome),
                    "is_default": maybe_replace(outcome, [None, 2, 0], 0.05),
                }

    def correlated_probability(outcome):
        return maybe_replace(
            round(rng.betavariate(2 + outcome, 4), rng.choice([1, 12])),
            EDGE_CASE_PROBABILITIES,
        )

    line_texts = [make_line() for _ in range(250)]
    source_files = ["bulk.data"] * 3 + [
        "a/1.data",
        "a/10.data",
        "A/2.data",
        "～.data",
        "\U0001f697.data",
        "",
    ]
    model_names = ["logistic", "boosting"]
    weights = [
        ("intercept", None, -1.3),
        ("installment", None, 0.21),
        ("loan_amount", None, 1.1e-4),
    ]
    weights += [
        ("purpose", "None", 2.5),
        ("purpose", None, 9.0),
        ("term", "24 months", 9.0),
    ]
    weights += [
        ("grade", name, rng.gauss(0, 1))
        for name in STANDARD_CODES["checking_status"].values()
    ]
    return {
        "applicant_lines": [
            {
                "line_id": line_id,
                "source_file": rng.choice(source_files),
                "received_at": day(line_id % 5),
                "line_text": text,
            }
            for line_id, text in zip(
                rng.sample(range(-50, 5000), 400), rng.choices(line_texts, k=400)
            )
        ],
        "applicants": [
            {
                "applicant_id": applicant_id,
                "submitted_at": rng.choice(EDGE_CASE_TIMESTAMPS),
                **make_applicant(),
            }
            for applicant_id in rng.sample(range(-50, 5000), 300)
        ]
        + [
            {"applicant_id": 2**62},
            {"applicant_id": -(2**62), "age": 2**31 - 1, "default_label": 2},
        ],
        "code_book": [
            {"code": code, "attribute_name": attribute, "label": name}
            for attribute, labels in STANDARD_CODES.items()
            for code, name in labels.items()
        ],
        "loans": [make_loan(loan_id) for loan_id in range(1000, 1400)],
        "risk_scores": with_duplicates([make_score() for _ in range(600)]),
        "score_feed": with_duplicates(
            [{"score_id": score_id, **make_score()} for score_id in range(1200)]
        ),
        "status_updates": with_duplicates(
            [make_status_update(update_id) for update_id in range(400)]
        ),
        "holdout_predictions": [
            *generate_predictions(
                1, [*model_names, "Boosting"], correlated_probability, 0.3
            ),
            *generate_predictions(2, model_names, lambda _: 0.28125, 0.3),
            *generate_predictions(3, model_names, correlated_probability, 0.0),
            *generate_predictions(4, ["logistic"], correlated_probability, 0.5),
        ],
        "saved_model": [
            dict(zip(("feature", "category", "weight"), weight)) for weight in weights
        ],
    }
