"""Small test corpora. All texts, including the insults, are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

SYLLABLES = {
    "north": ["ka", "sk", "tur", "vi", "ödh", "ny", "rek", "ull", "fj", "ost"],
    "south": ["la", "mi", "zo", "ción", "be", "pa", "que", "ro", "dí", "ga"],
    "east": ["shi", "wa", "xun", "che", "yo", "ji", "ng", "hua", "ze", "qi"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest keep_id kept row size key group salt count score label shard slot range partition block n bucket found"
).split()


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text after `num_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        substitution = [generate_text(rng, 1)]
        insertion = [words[pos], generate_text(rng, 1)]
        deletion = words if len(words) == 1 else []
        words[pos : pos + 1] = rng.choice([substitution, insertion, deletion])
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, and shared, null and extreme IDs."""
    rng = random.Random(0)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, generate_text(rng, 120_000)),
        (9005, "x" * 70_000),
        (9006, "Twice the SAME row"),
        (9006, "Twice the SAME row"),
        (9007, "one id with a first text"),
        (9007, "and with quite another"),
        (None, "a text without an id"),
        (None, None),
        (9008, "ÉΣ İß é ́x 漢字。😀 a b\x00c\x1cd <|endoftext|> it's 1,234.5"),
        (9009, "12345 !!! ..."),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose column name collisions."""
    df = make_df(spark, "doc_id long, text string", rows).repartition(
        partitions, "doc_id"
    )
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]}
    )


def spaced(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())
