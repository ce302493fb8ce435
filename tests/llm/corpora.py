"""Small test corpora. All text is synthetic."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row bytes words chunk size kept group bucket range copies grade a.b".split()
)


def generate_text(seed: int, n_words: int, vocabulary: int = 3_000) -> str:
    rng = random.Random(seed)
    return " ".join(word(rng.randrange(vocabulary)) for _ in range(n_words))


def word(word_id: int) -> str:
    syllables = ("ka", "lo", "mi", "ter", "su", "an", "ve", "ri", "ón", "pe")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def replace_words(text: str, positions: list[int], prefix: str) -> str:
    """Replace the words at the given positions with unique placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else token
        for i, token in enumerate(text.split(" "))
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_on_ascii_whitespace(text: str | None) -> list[str]:
    return [token.decode() for token in (text or "").encode().split()]


def make_edge_case_documents() -> list[Document]:
    """Return edge-case documents with distinct ids, including the minimum and maximum int64 values."""
    long_text = generate_text(1, 30_000)
    texts = [
        None,
        "",
        None,
        " \t\r\n\x0b\x0c ",
        "one",
        "ONE",
        " two  words ",
        "It's they'RE we'll 12345 x²½ ... \n\n\n  end  ",
        "no\xa0break\x85next line　wide\x1cfile​zero\x00nul",
        "ΟΔΟΣ İstanbul Straße é ́lone 日本語のテキスト 🙂🙂 \U0001e290\U0001e291a \U00011f50\U00011f511",
        "a<|endoftext|>b  <|endoftext|><|endoftext|> <|startoftext|>'s <|endoftext",
        "same line\nsame line\n\n\nsame line \nsame line",
        "again " * 300,
        "x" * 20_000,
        long_text,
        long_text,
        long_text + " tail",
    ]
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts))]
    return list(zip(ids, texts))


def frame(
    spark: SparkSession, documents: list[Document], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that conflict with the operators' internal column names."""
    ids, texts = zip(*documents) if documents else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return create_df_with_conflicting_columns(spark, table, n_partitions)


def create_df_with_conflicting_columns(
    spark: SparkSession, table: pa.Table, n_partitions: int = 3
) -> DataFrame:
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(n_partitions)
