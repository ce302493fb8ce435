"""Tests for parsing applicant lines and reading applicant files. The corrupted lines are synthetic."""

import gzip

import pytest
from pyspark.errors import PySparkException

from loanprism.operators import parsing
from loanprism.sources.applicant_files import read_applicant_lines, read_applicants
from tests.support import GOOD_LINE, rows, settings, table


def make_line_with_amount(amount: object) -> str:
    return GOOD_LINE.replace("2500", str(amount))


def test_each_line_is_parsed_or_rejected_with_first_error(spark):
    accepted = {
        make_line_with_amount("007"): 7,
        make_line_with_amount("-5"): -5,
        make_line_with_amount(""): None,
        " " * 20: None,
    }
    rejected = {
        None: ("blank", 0, None),
        "": ("blank", 0, None),
        " ": ("field_count", 2, None),
        f"{GOOD_LINE} ": ("field_count", 22, None),
        GOOD_LINE.replace(" ", "\t"): ("field_count", 1, None),
        f"{GOOD_LINE}\n": ("bad_integer", 21, "default_label"),
        make_line_with_amount("1234567890"): ("bad_integer", 21, "credit_amount"),
        make_line_with_amount("+5").replace(" 24 ", " x "): (
            "bad_integer",
            21,
            "duration_months",
        ),
    }
    records = [
        {"line_id": 10 * line_no, "source_file": "f", "line_text": text}
        for line_no, text in enumerate([*accepted, *rejected], start=1)
    ]
    lines = table(spark, "applicant_lines", records)
    assert (
        dict(rows(parsing.parse_lines(lines), "line_text", "credit_amount")) == accepted
    )
    assert rows(
        parsing.rejected_lines(lines),
        "line_no",
        "line_text",
        "reason",
        "field_count",
        "bad_field",
    ) == [
        (line_no, text, *error)
        for line_no, (text, error) in enumerate(
            rejected.items(), start=len(accepted) + 1
        )
    ]


def test_records_are_numbered_by_file_name_and_position_across_splits(spark, tmp_path):
    files = {
        "B.data": range(1, 4),
        "a b.data": range(4, 900),
        "a!.data": range(900, 905),
        "a+.data": range(905, 990),
    }
    for name, amounts in files.items():
        (tmp_path / name).write_text(
            "".join(f"{make_line_with_amount(amount)}\r\n" for amount in amounts)
        )
    (tmp_path / "z.data.gz").write_bytes(
        gzip.compress(make_line_with_amount(990).encode())
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 5_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        records = read_applicants(spark, str(tmp_path))
    assert rows(records, "member_id", "credit_amount") == [
        (i, i) for i in range(1, 991)
    ]


def test_reads_empty_fields_and_ten_digit_integer(spark, tmp_path):
    (tmp_path / "f").write_text(f"{' ' * 20}\n{make_line_with_amount(2**31 - 1)}\n")
    assert rows(
        read_applicants(spark, str(tmp_path)), "member_id", "credit_amount"
    ) == [(1, None), (2, 2**31 - 1)]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "line",
    [
        GOOD_LINE[:20],
        f"{GOOD_LINE} 1",
        make_line_with_amount("many"),
        make_line_with_amount(2**31),
        "",
    ],
)
def test_strict_read_raises_on_malformed_line(spark, tmp_path, line, ansi):
    (tmp_path / "f").write_text(f"{GOOD_LINE}\n{line}\n")
    expect_error = pytest.raises(PySparkException, match="malformed applicant")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), expect_error:
        read_applicants(spark, str(tmp_path))


def test_raw_read_preserves_order_and_malformed_lines(spark, tmp_path):
    (tmp_path / "1").write_text(f"{GOOD_LINE}\n\n")
    (tmp_path / "2").write_text("junk\n")
    lines = read_applicant_lines(spark, str(tmp_path))
    assert rows(lines, "line_id", "line_text") == [(1, GOOD_LINE), (2, ""), (3, "junk")]
