"""Test that corpus mixing meets its per-source targets regardless of input partitioning."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from loanprism.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.llm import brute_force
from tests.llm.corpora import create_df_with_conflicting_columns
from tests.support import rows

# Sorted by code point. UTF-16 order would swap the last two non-null names.
SOURCES = ["", "B", "a", "hot", "null", "wordless", "Ａ", "\U0001f600", None]


def create_corpus_df(spark, documents: list[tuple], n_partitions: int = 3):
    schema = pa.schema(
        {"doc_id": pa.int64(), "source": pa.string(), "text": pa.string()}
    )
    return create_df_with_conflicting_columns(
        spark, pa.table(list(zip(*documents)), schema), n_partitions
    )


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    rng = random.Random(3)
    sources = [rng.choice(SOURCES) if i % 3 else "hot" for i in range(1_500)]
    texts = [
        None if source == "wordless" else "word\n" * int(rng.expovariate(0.02))
        for source in sources
    ]
    return list(zip(range(1_500), sources, texts))


def test_each_source_meets_target_within_tolerance(spark, documents, both_join_plans):
    plan = {
        row.doc_id: row
        for row in plan_mix(
            create_corpus_df(spark, documents), MixConfig((5, 2, 1), 1.5, 2)
        ).collect()
    }
    word_counts = [(source, len((text or "").split())) for _, source, text in documents]
    sizes = {
        name: sum(count for source, count in word_counts if source == name)
        for name in SOURCES
    }
    targets = brute_force.compute_source_targets(
        sizes, dict(zip(SOURCES, (5, 2, 1) * 3)), total_share=1.5, max_repeats=2
    )
    assert len(plan) == len(documents) and sum(targets.values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for name, target in targets.items():
        source_rows = [
            plan[doc_id] for doc_id, source, _ in documents if source == name
        ]
        sampling_rate = target / (sizes[name] or 1)
        assert all(
            (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1.001
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, documents):
    def sample_copy_counts(n_partitions: int, seed: int) -> list[tuple]:
        return rows(
            plan_mix(
                create_corpus_df(spark, documents, n_partitions),
                MixConfig((1,), 0.5, seed=seed),
            ),
            "doc_id",
            "copies",
        )

    assert (
        sample_copy_counts(1, seed=0)
        == sample_copy_counts(5, seed=0)
        != sample_copy_counts(5, seed=1)
    )


def test_named_weights_upsample_rows_and_exclude_unlisted_sources(spark):
    documents = [
        (1, "a", "x " * 30_000),
        (2, None, "y z"),
        (3, "unnamed", "w " * 20_000),
    ]
    docs_df = create_corpus_df(
        spark, [*documents, (2, None, "y z"), (None, "a", "no id")]
    )
    mixed_df = mix_documents(
        docs_df, MixConfig({"a": 1, None: 1, "absent": 9}, total_share=5, max_repeats=3)
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(rows(mixed_df)) == dict.fromkeys(
        rows(create_corpus_df(spark, documents[:2])), 3
    )


@pytest.mark.parametrize("arguments", [((),), ((1, -1),), ((1,), -0.5), ((1,), 1, 0)])
def test_rejects_invalid_mix_config(arguments):
    with pytest.raises(ValueError):
        MixConfig(*arguments)
