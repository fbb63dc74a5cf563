"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs_df, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory containing ``documents``, ``labels`` and ``benchmark``. All stages except
the last preserve the input columns and pass null and empty texts through unchanged. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm import queries
from tripgrid.llm.decontamination import drop_contaminated, split_questions
from tripgrid.llm.jaccard import drop_near_duplicates
from tripgrid.llm.packing import pack_pieces
from tripgrid.llm.secret_scan import redact_secrets
from tripgrid.llm.spans import PLACEHOLDER
from tripgrid.llm.toxicity import drop_toxic
from tripgrid.scaling.workspace import written_copy


def remove_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the grammar-based toxicity model, tuned on ``labels``."""
    return drop_toxic(
        docs_df, queries.toxicity_model(spark, sf_dir), queries.DECISION_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the first document in each exact or near-duplicate cluster."""
    return drop_near_duplicates(docs_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        docs_df, split_questions(queries.dataset(spark, sf_dir, "benchmark"))
    )


def remove_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``, if present, for texts containing a placeholder."""
    redacted_df = redact_secrets(
        docs_df, queries.tokenizer_file(queries.SECRET_VOCABULARY)
    )
    if "n_chars" not in docs_df.columns:
        return redacted_df
    text_length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
    has_placeholder = F.col("text").contains(PLACEHOLDER)
    return redacted_df.withColumn(
        "n_chars", F.when(has_placeholder, text_length).otherwise(F.col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document piece's token IDs, assigned sequence and offset in that sequence."""
    return pack_pieces(queries.pieces_with_checksums(docs_df), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs_df = queries.dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = written_copy(stage(spark, docs_df, sf_dir))
    return docs_df
