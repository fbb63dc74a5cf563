"""Builders for small test corpora. All texts, labels and vectors are synthetic."""

from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_arrow_table, make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
SYLLABLES = {
    "north": "sk ul fj or vik gr an dø".split(),
    "south": "la mi co ra ño be ti ez".split(),
    "east": "жи во ска ни то ра пу ле".split(),
}
# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *"id key node row row_hash count label high low shard component draw pieces".split(),
    *("work_0", "so_far_0", "latest_0", "_salt", "a.b", "back`tick"),
)


def generate_text(rng: Random, num_words: int, language: str = "south") -> str:
    """Generate sentences of synthetic words from the language's syllables."""
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )
    return " ".join(sentences)


def replace_random_words(rng: Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in a text with random tokens."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


LONG_TEXT = generate_text(Random(0), 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "...",
    "\x00",
    "İ😀 漢字 é",
    "twice",
    "twice",
    LONG_TEXT,
]


def make_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts, plus a duplicate row, a duplicate ID and two null IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (7, "twice"),
        (3, "other"),
        (None, "twice"),
        (None, None),
    ]


def make_edge_case_df(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of the edge-case rows with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, make_edge_case_rows(), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a string column for each conflicting name not already in the DataFrame."""
    missing_names = [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        if name not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in missing_names))


def write_corpus(output_dir: Path, **datasets: Sequence[tuple]) -> str:
    """Write every corpus dataset to Parquet, empty by default, and return the directory."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(datasets.get(name, []), StructType.fromDDL(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
