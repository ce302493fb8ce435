"""Test that license notices are detected at any offset, and only when enough of the template matches."""

import re

import pytest
from pyspark.sql.functions import array, concat_ws, lit

from loanprism import scratch
from loanprism.llm import license_scan
from loanprism.llm.license_scan import WINDOW, choose_banding, scan_licenses
from loanprism.llm.license_templates import standard_templates
from tests.llm.corpora import (
    replace_words,
    frame,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_final_plan, rows


def test_detects_all_templates_at_every_offset_without_false_positives(
    spark, both_join_plans
):
    positive_cases = [
        (
            license_id,
            f"{generate_text(offset, offset)} {template.upper() if offset % 2 else template}\n{generate_text(offset + 50, offset % 5)}",
        )
        for license_id, template in standard_templates()
        for offset in range(2 * WINDOW)
    ]
    documents = make_edge_case_documents() + [
        (i, text) for i, (_, text) in enumerate(positive_cases, start=100)
    ]
    expected = [(doc_id, []) for doc_id, _ in make_edge_case_documents()]
    expected += [
        (i, [license_id]) for i, (license_id, _) in enumerate(positive_cases, start=100)
    ]
    assert rows(scan_licenses(frame(spark, documents)), "doc_id", "licenses") == sorted(
        expected
    )


def test_containment_is_exact_and_ignores_scattered_fragments(spark):
    # A synthetic license with 41 distinct words, giving 40 shingles.
    template = " ".join(f"term{i}" for i in range(41))
    fragmented_text = f" {generate_text(1, 60)} ".join(
        " ".join(template.split()[i : i + 11]) for i in range(0, 40, 10)
    )
    documents = [
        (1, f"{generate_text(2, 30_000)} {template}"),
        (
            2,
            f"{generate_text(3, 7)} {replace_words(template, [5, 20, 30], 'other')} {generate_text(4, 9)}",
        ),
        (3, replace_words(template, [5, 12, 20, 30], "other")),
        (4, fragmented_text),
    ]
    docs_df = frame(spark, [*documents, documents[1], (None, template)])
    matches = {
        row.doc_id: list(map(tuple, row.matches))
        for row in scan_licenses(docs_df, [("Own", template)]).collect()
    }
    assert matches == {
        1: [("Own", 1.0, 30_000, 30_041)],
        2: [("Own", 0.85, 7, 48)],
        3: [],
        4: [],
    }


def test_detects_multiple_licenses_without_python_udfs(spark, monkeypatch):
    staged_dfs, original_stage = [], scratch.stage
    monkeypatch.setattr(
        scratch, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )
    documents = [
        (
            1,
            "All rights reserved. Released under the MIT License, or the Apache License, Version 2.0.",
        ),
        (2, "He reserved all rights to the license, version 3, under CC BY-NC 3.0."),
    ]
    result_df = scan_licenses(frame(spark, documents))
    assert rows(result_df, "doc_id", "licenses") == [
        (1, ["Apache-2.0", "LicenseRef-All-Rights-Reserved", "MIT"]),
        (2, []),
    ]
    assert not any(
        re.search("Python|Arrow|Pandas", get_final_plan(df))
        for df in [*staged_dfs, result_df]
    )


def test_lsh_miss_rate_matches_theoretical_probability(spark):
    banding = choose_banding(piece_shingles=2, miss_probability=0.05)
    n_trials = 20_000
    assert banding.miss_probability(2 / WINDOW) <= 0.05

    def compute_buckets(n_shingles: int):
        shingles = array([concat_ws(" ", "id", lit(i)) for i in range(n_shingles)])
        windows_df = license_scan._shingle_windows(
            spark.range(n_trials), "id", shingles, WINDOW, WINDOW
        )
        return license_scan._with_lsh_buckets(windows_df, WINDOW, banding).select(
            "id", "bucket"
        )

    n_retrieved = (
        compute_buckets(WINDOW)
        .intersect(compute_buckets(2))
        .select("id")
        .distinct()
        .count()
    )
    assert 1 - n_retrieved / n_trials == pytest.approx(
        banding.miss_probability(2 / WINDOW), abs=0.006
    )


def test_rejects_templates_shorter_than_three_words(spark):
    for template in ("one", "two words"):
        with pytest.raises(ValueError, match="three words"):
            scan_licenses(frame(spark, []), [("Own", template)])
