"""Queries that run the corpus operators with production settings on Parquet datasets.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``embeddings``. Tokenizer files
are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.llm import personal_data, secret_scan
from tripgrid.llm.decontamination import split_questions, with_leaks
from tripgrid.llm.embedding_dedup import embedding_components
from tripgrid.llm.jaccard import jaccard_components
from tripgrid.llm.language import fit_language_model, with_language
from tripgrid.llm.packing import pack_pieces
from tripgrid.llm.quality import fit_quality_model, with_quality
from tripgrid.llm.spans import format_spans
from tripgrid.llm.token_counts import with_token_count
from tripgrid.llm.tokenizing import tokenize_into_pieces
from tripgrid.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from tripgrid.llm.training import in_fold

DECISION_THRESHOLD = 0.7
TOKEN_LIMIT = 1024
SEQUENCE_LENGTH, END_OF_DOCUMENT = 4096, 1

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"

# (number of folds, held-out fold) for each model.
QUALITY_FOLD = (4, 2)
TOXICITY_FOLD = (3, 1)
LANGUAGE_FOLD = (3, 1)


def dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet dataset from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. Only the submitting process needs access to it."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training folds and score every document."""
    docs = dataset(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *QUALITY_FOLD)
    model = fit_quality_model(
        docs, dataset(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(with_quality(docs, model), held_out, F.col("quality"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training folds and score every document."""
    docs = dataset(spark, data_dir, "documents")
    scored_df = with_toxicity(docs, toxicity_model(spark, data_dir))
    return _select_predictions(
        scored_df, in_fold("doc_id", *TOXICITY_FOLD), F.col("toxicity.score")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the held-out fold."""
    labels = dataset(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_FOLD)
    )
    return fit_toxicity_model(dataset(spark, data_dir, "documents"), labels)


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report secret spans per document, with counts and a digest of the pattern-based matches."""
    docs = dataset(spark, data_dir, "documents")
    scanned_df = secret_scan.with_secrets(
        docs, tokenizer_file(SECRET_VOCABULARY, tokenizer_dir)
    )
    return _span_report(scanned_df, F.col("secrets"), secret_scan.PATTERN_KINDS)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    docs = dataset(spark, data_dir, "documents")
    return with_token_count(
        docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched items and maximum overlap scores."""
    items = split_questions(dataset(spark, data_dir, "benchmark"))
    metrics = ("score", "question_overlap", "answer_overlap")
    return with_leaks(dataset(spark, data_dir, "documents"), items).select(
        "doc_id",
        (F.array_size("leaks") > 0).alias("contaminated"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(F.zeroifnull(F.array_max(f"leaks.{name}")).alias(name) for name in metrics),
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence, with a checksum of its token ids."""
    pieces = pieces_with_checksums(dataset(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_LENGTH)


def pieces_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for packing and add the CRC-32 of each piece's token ids."""
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings at cosine similarity >= 0.93 and flag one to keep in each."""
    return embedding_components(dataset(spark, data_dir, "embeddings"))


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached(vec_id, root) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT other, root FROM reached JOIN links USING (vec_id) WHERE root < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(root) AS component_id, min(root) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_components(dataset(spark, data_dir, "documents"))


TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT pairs.doc_id, other
    FROM (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
    ) pairs JOIN sizes x USING (doc_id) JOIN sizes y ON y.doc_id = other
    WHERE 100 * common >= 80 * (x.n + y.n - common)
), reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
)
SELECT doc_id, n AS n_shingles, min(root) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report personal data spans per document, with counts and a digest for ``BASE_KINDS``."""
    scanned_df = personal_data.with_personal_data(dataset(spark, data_dir, "documents"))
    return _span_report(scanned_df, F.col("personal_data"), personal_data.BASE_KINDS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language classifier on the training folds and predict every document's language."""
    docs = dataset(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *LANGUAGE_FOLD)
    predictions = with_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, score: Column
) -> DataFrame:
    predicted = (score >= DECISION_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def _span_report(
    scanned_df: DataFrame, spans: Column, base_kinds: tuple[str, ...]
) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return scanned_df.select(
        "doc_id",
        *(
            F.array_size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
