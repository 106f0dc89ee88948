"""Queries that run the corpus operators with production settings on full tables in ``data_dir``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, log1p, sha2, size

from voxmood.llm.decontamination import find_benchmark_matches, contamination_report
from voxmood.llm.language import fit_language_identifier
from voxmood.llm.language_model import fit_language_model
from voxmood.llm.minhash import MinHash
from voxmood.llm.mixing import mix_sources
from voxmood.llm.near_duplicates import near_duplicate_groups
from voxmood.llm.neighbours import nearest_neighbours
from voxmood.llm.quality import fit_quality
from voxmood.llm.repeats import remove_repeats
from voxmood.llm.token_counts import count_tokens
from voxmood.llm.toxicity import ClassifierChain, fit_chain
from voxmood.sources.tables import read_table, spread, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUERY_SPACING = 20
THRESHOLD = 0.5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents"), table_path(data_dir, "documents")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def moderation_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Fit a classifier chain on the two categories in ``labels``: spam, then toxic."""
    spam = (1 - col("quality")).alias("spam")
    labels = read_table(spark, data_dir, "labels").select("doc_id", spam, "toxic")
    return fit_chain(_read_documents(spark, data_dir), labels, ["spam", "toxic"])


def standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with weights cycling through 1, 2, 3, slightly downweighting short documents."""
    return mix_sources(docs, weight=col("position") % 3 + 1, priority=log1p("size"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing one edit per ten characters."""
    docs = _read_documents(spark, data_dir)
    matches = find_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return contamination_report(docs, matches)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a word-bigram Jaccard similarity of at least 80%."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(w), 2)), lambda i: concat_ws(' ', w[i], w[i + 1]))
    ) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words
    UNION SELECT doc_id, links.other FROM reach JOIN links ON links.one = reach.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 200-byte substrings that occur at least twice."""
    return remove_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens with the tokenizer in ``$TOKENIZER_DIR`` and flag documents over the limit."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % QUERY_SPACING == 0)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag, with its toxicity and spam probabilities."""
    scored = moderation_chain(spark, data_dir).score(_read_documents(spark, data_dir))
    is_toxic = (col("toxic_score") >= THRESHOLD).alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_score", "spam_score")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = fit_language_identifier(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability, holding out one of seven folds from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = fit_language_model(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prose quality using only weak supervision, and flag the documents to keep."""
    docs = _read_documents(spark, data_dir)
    keep = (col("quality_score") >= THRESHOLD).alias("keep")
    return (
        fit_quality(docs)
        .score(docs)
        .select("doc_id", keep, "quality_score", "weak_label")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix = standard_mix(_read_documents(spark, data_dir))
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )
