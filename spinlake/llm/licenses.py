"""Licence notice detection using only native DataFrame operations.

Texts are scanned in sliding windows of WINDOW shingles with 50% overlap. Templates are split into
pieces short enough that each fits entirely within some window. If a passage contains a fraction of
a template's shingles in order, it contains at least that fraction of one piece. This gives a lower
bound on the Jaccard similarity of the piece and its window, which determines how many MinHash bands
the piece needs. Each band is a single MinHash value, because the lower bound for a three-word
notice is only 1 / WINDOW.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.corpus import document_texts
from spinlake.llm.license_templates import TEMPLATES
from spinlake.llm.shingles import min_count_for_fraction, shingles
from spinlake.operators.frames import create_literal_df

# The shortest notice, "all rights reserved", must still produce a shingle.
SHINGLE_WORDS = 3
WINDOW = 8
STRIDE = WINDOW // 2
MAX_PIECE_SHINGLES = WINDOW - STRIDE + 1

# Limits the broadcast size: templates and their bands take up to about 100 bytes per character.
MAX_TEMPLATE_CHARACTERS = 2_000_000


def find_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    containment: float = 0.8,
    miss_probability: float = 0.001,
) -> DataFrame:
    """Return one row per document and detected licence.

    `templates` holds (licence, text) pairs, each text at least three words long. A passage of about
    the template's length matches if it contains at least the `containment` fraction of the
    template's distinct shingles. The false negative probability is at most `miss_probability`.
    Returns `doc_id`, `license`, the highest `containment` and `near_word`, the word offset of the
    first matching window.

    Null or empty texts and rows with a null id produce no output. Rows are deduplicated by id.
    Texts are scanned once and never shuffled.
    """
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters at a time"
        )
    rows = [
        (template_id, name, text) for template_id, (name, text) in enumerate(templates)
    ]
    schema = {"template": "int", "license": "string", "text": "string"}
    template_shingles = create_literal_df(documents.sparkSession, rows, schema).select(
        "template", "license", shingles("text", SHINGLE_WORDS).alias("wording")
    )
    lsh_index = _piece_bands(template_shingles, containment, miss_probability)
    num_bands = lsh_index.agg(F.max("band")).first()[0] or 1

    candidates = (
        _window_bands(document_texts(documents), num_bands)
        .join(F.broadcast(lsh_index.drop("band")), "minhash")
        .join(F.broadcast(template_shingles), "template")
    )
    return (
        candidates.select(
            "doc_id", "license", "start", _containment_score(containment).alias("share")
        )
        .filter(F.col("share") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max("share").alias("containment"), F.min("start").alias("near_word"))
    )


def bands_needed(
    piece_size: Column, containment: float, miss_probability: float
) -> Column:
    """Return the band count needed to match a piece to its window within `miss_probability`."""
    min_overlap = min_count_for_fraction(piece_size, containment)
    min_jaccard = min_overlap / (WINDOW + piece_size - min_overlap)
    return F.ceil(math.log(miss_probability) / F.log1p(-min_jaccard)).cast("int")


def _piece_bands(
    template_shingles: DataFrame, containment: float, miss_probability: float
) -> DataFrame:
    """Compute the `minhash` per piece and `band`, with the piece's `offset` in its `template`."""
    size = F.size("wording").cast("bigint")
    num_pieces = F.ceil(size / MAX_PIECE_SHINGLES)
    offset, end = (
        (size * (F.col("number") - shift) / num_pieces).cast("int") for shift in (1, 0)
    )
    pieces = (
        template_shingles.filter(size > 0)
        .withColumn("number", F.explode(F.sequence(F.lit(1), num_pieces)))
        .select(
            "template",
            offset.alias("offset"),
            F.array_distinct(F.slice("wording", offset + 1, end - offset)).alias(
                "piece"
            ),
        )
    )
    num_bands = bands_needed(F.size("piece"), containment, miss_probability)
    hashes = F.transform("piece", lambda shingle: _band_hash(F.xxhash64(shingle)))
    return pieces.withColumn("band", F.explode(F.sequence(F.lit(1), num_bands))).select(
        "template", "offset", "band", F.array_min(hashes).alias("minhash")
    )


def _window_bands(texts: DataFrame, num_bands: int) -> DataFrame:
    """Compute the `minhash` per window and band, with the window's `start` offset in `shingles`.

    The rows must stay in a single whole-stage codegen loop, which passes the shingle array by
    reference. A lambda inside a generator would break that loop and copy the array for every
    window, and a non-outer generator over a column would make Spark evaluate the column twice.
    """
    hash_columns = [f"hash_{k}" for k in range(WINDOW)]

    def build_window(start: Column) -> Column:
        hashes = (F.xxhash64(F.get("shingles", start + k)) for k in range(WINDOW))
        return F.struct(
            start.alias("start"), *(h.alias(n) for h, n in zip(hashes, hash_columns))
        )

    starts = F.sequence(F.lit(0), F.size("shingles"), F.lit(STRIDE))
    minhash = F.least(*(_band_hash(F.col(name)) for name in hash_columns))
    return (
        texts.select("doc_id", shingles("text", SHINGLE_WORDS).alias("shingles"))
        .withColumn("windows", F.transform(starts, build_window))
        .select("doc_id", "shingles", F.inline_outer("windows"))
        .withColumn("band", F.explode(F.lit(list(range(1, num_bands + 1)))))
        .select("doc_id", "shingles", "start", minhash.alias("minhash"))
    )


def _band_hash(shingle_hash: Column) -> Column:
    """Salt the hash with the band number, so the MinHash value alone can be the join key."""
    return F.xxhash64("band", shingle_hash)


def _containment_score(containment: float) -> Column:
    """Return the fraction of a template's shingles found in the passage around a MinHash match."""
    size = F.size("wording")
    margin = WINDOW + size - min_count_for_fraction(size, containment)
    passage_start = F.greatest(F.col("start") - F.col("offset") - margin, F.lit(0))
    passage = F.slice("shingles", passage_start + 1, size + 2 * margin)
    return F.size(F.array_intersect("wording", passage)) / F.size(
        F.array_distinct("wording")
    )
