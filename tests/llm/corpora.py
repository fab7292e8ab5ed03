"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "key row rank count hash kept keep_id ids start spans features probability shingles signature "
    "path item items license containment log_weight payload original changes _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words",
    "naïve 日本語 🎵 ▁mark    x\x00y � <s> <|endoftext|> it's\r\n\r\n  end ",
    "a" * 3000,
    "ho " * 900,
]


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text that shares no passage with text from other seeds."""
    return " ".join(generate_words(seed, num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace `num_replacements` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def create_text_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) pairs."""
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def create_edge_case_corpus(
    spark: SparkSession, texts: Iterable[str]
) -> tuple[DataFrame, dict[int, str]]:
    """Return a DataFrame of `texts` plus edge cases, and the expected text for each valid id.

    Ids start at 0. The edge cases are EDGE_CASE_TEXTS, a very long text, a duplicate row, an id
    with conflicting texts, null ids, and the columns in CLASHING_COLUMNS.
    """
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                generate_text(9001, 60_000),
                generate_text(9002, 80),
            ]
        )
    )
    last_id, last_text = rows[-1]
    invalid_rows = [
        rows[-1],
        (last_id, f"{last_text}z"),
        (None, last_text),
        (None, None),
    ]
    clashing_columns = dict.fromkeys(CLASHING_COLUMNS, F.lit(None).cast("string"))
    documents = create_text_df(spark, rows + invalid_rows).withColumns(clashing_columns)
    return documents, {doc_id: text or "" for doc_id, text in rows}


def read_documents(data_dir: str) -> dict[int, str]:
    """Read the documents table into a mapping from id to text."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> Mapping[int, dict]:
    """Collect rows into a mapping keyed by id, asserting that ids are unique."""
    records = df.toArrow().to_pylist()
    records_by_id = {record[id_col]: record for record in records}
    assert len(records_by_id) == len(records)
    return records_by_id


def word_shingles(tokens: list[str], width: int = 5) -> set[tuple[str, ...]]:
    """Return the set of `width`-word shingles. Shorter inputs produce a single shingle."""
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    }
