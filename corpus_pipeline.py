"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``,
``labels`` and ``benchmark``. A stage reads only the columns in the ``documents`` schema, so extra
columns are dropped and cannot conflict with its own. Rows with a null id are dropped, and rows
are deduplicated by id. Null and empty texts pass through the filters unchanged, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from voxmood.llm.decontamination import find_benchmark_matches
from voxmood.llm.mixing import repeat_documents
from voxmood.llm.near_duplicates import near_duplicate_groups
from voxmood.llm.queries import THRESHOLD, moderation_chain, standard_mix
from voxmood.llm.repeats import remove_repeats
from voxmood.llm.shuffles import store
from voxmood.llm.tasks import prepare_documents
from voxmood.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_METADATA_COLUMNS = [name for name in COLUMNS if name != "text"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a moderation chain trained on ``sf_dir``'s labels."""
    scored_df = moderation_chain(spark, sf_dir).score(docs, keep=COLUMNS)
    return scored_df.where(col("toxic_score") < THRESHOLD).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on 5-word shingles)."""
    duplicates_df = store(
        near_duplicate_groups(docs).where(~col("kept")).select("doc_id")
    )
    return prepare_documents(docs, COLUMNS).join(duplicates_df, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, and drop documents that become blank as a result."""
    deduped_df = remove_repeats(docs, keep=_METADATA_COLUMNS)
    text = col("kept_text")
    is_unchanged = size("spans") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length(text))
    filtered_df = deduped_df.where(is_unchanged | text.rlike(r"\S"))
    return filtered_df.withColumns({"text": text, "n_chars": n_chars}).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    matches_df = store(
        find_benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"))
    )
    return prepare_documents(docs, COLUMNS).join(matches_df, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per ``copy`` sampled by the standard mix, excluding texts with no words."""
    return repeat_documents(prepare_documents(docs, COLUMNS), standard_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
