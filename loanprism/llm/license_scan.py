"""License notice detection using only Spark SQL.

Texts are shingled into word bigrams, ignoring case and punctuation. Documents are split into overlapping windows,
and templates into pieces short enough that any occurrence of a piece is fully contained in some window. MinHash LSH
retrieves the pieces similar to each window. Each candidate template is then verified against the actual words: the
corresponding span of the document must contain enough of the template's shingles.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    exists,
    explode,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from loanprism import scratch
from loanprism.llm.corpus import (
    let,
    deduplicate_by_id,
    null_to_empty,
    map_sliding_windows,
    words,
)
from loanprism.llm.joins import Lookup
from loanprism.llm.license_templates import standard_templates
from loanprism.llm.minhash import Banding

WINDOW = 6
STRIDE = 3
PIECE_WIDTH = WINDOW - STRIDE + 1
BAND_ROWS = 2

# The LSH index is broadcast, so a larger catalogue is rejected and must be split across multiple scans.
MAX_INDEX_ENTRIES = 5_000_000

_HASH_MASK = (1 << 31) - 1
_BITMAP_BITS = 1 << 16


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_containment: float = 0.85,
    miss_probability: float = 1e-4,
) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``licenses`` and ``matches`` (the best match per license).

    ``templates`` are (license, text) pairs, each text at least three words long. A match holds the ``license``, the
    ``containment`` (the fraction of the template's shingles found) and the word range [``start``, ``end``). If the
    matches of two licenses mostly overlap, only the one with the higher containment is kept.

    The band count is chosen so that a window containing an intact piece misses it with at most ``miss_probability``.

    Null or empty texts have no matches, and long texts are not truncated. Rows with a null id are dropped, and the
    rest are deduplicated by id. Other columns are ignored. Empty input returns an empty result.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    catalogue = _build_template_catalogue(
        docs.sparkSession, templates or standard_templates()
    )
    candidates = _retrieve_candidates(texts, catalogue, miss_probability)
    offsets = Lookup.of(
        candidates.groupBy("doc_id").agg(
            collect_list(struct("template", "start")).alias("places")
        )
    )
    matches = _verify_candidates(offsets.join(texts, "doc_id"), catalogue).filter(
        col("containment") >= min_containment
    )

    match = struct("license", "containment", "start", "end")
    rank_key = struct("containment", col("end") - col("start"), -col("start"))
    per_license = matches.groupBy("doc_id", "license").agg(
        max_by(match, rank_key).alias("match")
    )
    per_document = per_license.groupBy("doc_id").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    match_lookup = Lookup.of(
        per_document.withColumn("matches", _drop_dominated_matches(col("matches")))
    )
    doc_matches = coalesce("matches", array())
    all_docs = match_lookup.join(texts.select("doc_id"), "doc_id", "left")
    return all_docs.select(
        "doc_id", doc_matches["license"].alias("licenses"), doc_matches.alias("matches")
    )


def choose_banding(piece_shingles: int, miss_probability: float) -> Banding:
    """Return the banding with the fewest bands that satisfies ``miss_probability``.

    A piece with ``piece_shingles`` distinct shingles has a Jaccard similarity of at least ``piece_shingles / WINDOW``
    with any window that contains it.
    """
    collision_probability = (piece_shingles / WINDOW) ** BAND_ROWS
    return Banding(
        math.ceil(math.log(miss_probability) / math.log1p(-collision_probability)),
        BAND_ROWS,
    )


def _shingles(text: Column) -> Column:
    return map_sliding_windows(
        words(lower(text), r"[\p{L}\p{N}]+"),
        2,
        lambda word, next_word: concat_ws(" ", word, next_word),
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    licenses, texts = zip(*templates)
    df = spark.createDataFrame(
        pa.table(
            {"template": range(len(templates)), "license": licenses, "text": texts}
        )
    )
    return scratch.stage(
        df.select(
            "template", "license", _shingles(col("text")).alias("wording")
        ).coalesce(1)
    )


def _retrieve_candidates(
    texts: DataFrame, catalogue: DataFrame, miss_probability: float
) -> DataFrame:
    """Return each ``template`` sharing an LSH bucket with a window, and its approximate ``start`` in the document."""
    pieces = _shingle_windows(
        catalogue, "template", col("wording"), PIECE_WIDTH, PIECE_WIDTH
    )
    sizes = F.size(array_distinct(array(*_member_column_names(PIECE_WIDTH))))
    n_pieces, min_size, n_templates = pieces.agg(
        count("*"), F.min(sizes), count_distinct("template")
    ).first()
    if n_templates < catalogue.count() or min_size < 2:
        raise ValueError(
            "a template needs at least three words, and may not repeat one word over and over"
        )
    banding = choose_banding(min_size, miss_probability)
    if n_pieces * banding.bands > MAX_INDEX_ENTRIES:
        raise ValueError(
            f"the templates need more than {MAX_INDEX_ENTRIES} index entries; scan for them in parts"
        )

    index = _with_lsh_buckets(pieces, PIECE_WIDTH, banding).select(
        "bucket", "template", col("at").alias("piece_at")
    )
    windows = _shingle_windows(
        texts, "doc_id", _shingles(null_to_empty("text")), WINDOW, STRIDE
    )
    collisions = _with_lsh_buckets(
        windows.filter(_bitmap_prefilter(pieces)), WINDOW, banding
    ).join(broadcast(index), "bucket")
    return collisions.select(
        "doc_id", "template", (col("at") - col("piece_at")).alias("start")
    ).distinct()


def _bitmap_prefilter(pieces: DataFrame) -> Column:
    """Build a predicate that skips windows sharing no shingle with any piece, since their MinHashes cannot match.

    The pieces' shingles are stored in a fixed-size bitmap, which allows false positives but no false negatives.
    """
    set_bits = pieces.select(
        explode(
            array(
                [
                    col(member) % _BITMAP_BITS
                    for member in _member_column_names(PIECE_WIDTH)
                ]
            )
        )
    ).distinct()
    flags = np.zeros(_BITMAP_BITS, bool)
    flags[[bit for (bit,) in set_bits.collect()]] = True
    packed_bits = np.packbits(flags, bitorder="little").view("<i8")
    bitmap = split(lit(",".join(map(str, packed_bits))), ",").cast("array<long>")
    bits = [col(member) % _BITMAP_BITS for member in _member_column_names(WINDOW)]
    return (
        greatest(
            *[
                getbit(bitmap[shiftright(bit, 6)], (bit % 64).cast("int"))
                for bit in bits
            ]
        )
        == 1
    )


def _member_column_names(width: int) -> list[str]:
    return [f"member_{i}" for i in range(width)]


def _shingle_windows(
    df: DataFrame, key: str, shingles: Column, width: int, stride: int
) -> DataFrame:
    """Return one row per sliding window of ``width`` shingle hashes, with its offset in ``at``.

    Windows start every ``stride`` positions, and the last is aligned to the end of the text. A shorter text yields
    one window, padded by repeating its last shingle, which does not affect the MinHash.
    """
    hashed = df.select(
        key,
        transform(shingles, lambda x: xxhash64(x).bitwiseAND(_HASH_MASK)).alias(
            "hashes"
        ),
    )
    size = F.size("hashes")
    last_start = greatest(size - width, lit(0))
    steps = when(size > 0, sequence(lit(0), last_start + stride - 1, lit(stride)))
    exploded = hashed.withColumn("step", explode(steps))
    start = least("step", last_start)
    members = [
        col("hashes")[least(start + i, size - 1)].alias(name)
        for i, name in enumerate(_member_column_names(width))
    ]
    return exploded.select(key, start.alias("at"), *members)


def _with_lsh_buckets(windows: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Return one row per window and band, with its LSH ``bucket``.

    Each MinHash permutes the 31-bit hashes by multiplying them by an odd constant.
    """
    multipliers = (
        np.random.RandomState(0).randint(_HASH_MASK, size=(banding.bands, banding.rows))
        | 1
    )
    names = [f"multiplier_{row}" for row in range(banding.rows)]
    bands = inline(
        arrays_zip(*[lit(column.tolist()) for column in multipliers.T])
    ).alias(*names)
    minhashes = [
        least(
            *[
                (col(member) * col(name)).bitwiseAND(_HASH_MASK)
                for member in _member_column_names(width)
            ]
        )
        for name in names
    ]
    return windows.select("*", bands).withColumn("bucket", xxhash64(*minhashes))


def _verify_candidates(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each candidate template's containment in its document span, padded to allow for 25% more words."""
    shingled = docs.select("doc_id", _shingles(col("text")).alias("shingles"), "places")
    candidates = shingled.select("doc_id", "shingles", inline("places")).join(
        broadcast(catalogue), "template"
    )
    padding = WINDOW + floor(F.size("wording") / 4).cast("int")
    span_start = greatest(col("start") - padding, lit(0))
    spans = candidates.select(
        "doc_id",
        "license",
        span_start.alias("first"),
        F.slice("shingles", span_start + 1, F.size("wording") + 2 * padding).alias(
            "stretch"
        ),
        array_distinct("wording").alias("wording"),
    )
    shared = array_intersect("stretch", "wording")
    return spans.select(
        "doc_id",
        "license",
        (F.size(shared) / F.size("wording")).alias("containment"),
        (col("first") + array_position("stretch", get(shared, 0)) - 1).alias("start"),
        (
            col("first")
            + array_position("stretch", try_element_at(shared, lit(-1)))
            + 1
        ).alias("end"),
    )


def _drop_dominated_matches(matches: Column) -> Column:
    def dominates(other: Column, match: Column) -> Column:
        overlap = least(other["end"], match["end"]) - greatest(
            other["start"], match["start"]
        )
        return (other["containment"] > match["containment"]) & (
            2 * overlap > match["end"] - match["start"]
        )

    return let(
        matches,
        lambda arr: F.filter(
            arr, lambda match: ~exists(arr, lambda other: dominates(other, match))
        ),
    )
