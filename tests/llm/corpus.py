"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.sources.literals import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Covers null, empty and blank text, an oversized word, wide and unusual whitespace, and escape-like sequences.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ...",
    "y" * 3_000,
    "Ünï cödé   İß 漢字　漢字 😀😀\x85end\x00nul",
    "a a a a a a a",
    "one\r\none\r\n\n \none\n",
    "back\\slash <|endoftext|> it's  'll <\\ $1",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_shingles(words: Sequence[str], shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in words]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def generate_text(seed: int, num_words: int, alphabet: str = "aeioubdklmnrst") -> str:
    """Generate sentences of random words, about a third of which are high-frequency words."""
    rng = random.Random(seed)

    def random_word() -> str:
        stem = (
            rng.choice(alphabet) * 2
            if rng.random() < 0.3
            else "".join(rng.choices(alphabet, k=rng.randint(3, 9)))
        )
        return stem + rng.choice([" "] * 12 + [", ", ". ", ".\n"])

    return "".join(random_word() for _ in range(num_words)).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text."""
    words = split_words(text)
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with ``DOCUMENTS_SCHEMA``, filling omitted trailing columns with nulls."""
    return create_local_dataframe(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def make_documents_from_texts(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def labels(
    spark: SparkSession, label_column: str, values: Sequence[int | None]
) -> DataFrame:
    return create_local_dataframe(
        spark, list(enumerate(values)), f"doc_id bigint, {label_column} int"
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus one whose name needs quoting. Each column's value is its own name."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "odd.name")))


def assert_extra_columns_preserved(rows: Sequence, *names: str) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in (*names, "odd.name")
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))
