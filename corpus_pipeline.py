"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and resample.

Each stage takes the Spark session, the previous stage's output, and the directory of the other input tables.
All stages process untruncated text, return empty output for empty input, and pass through extra columns,
except that the last stage overwrites any existing ``copy`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.jaccard import drop_near_duplicates
from forecourt.llm.jobs import DOMAIN_WEIGHTS, labelled_domains
from forecourt.llm.mixing import apply_sampling_plan, mixing_plan
from forecourt.llm.quality import apply_quality_filter
from forecourt.llm.secret_scan import redact_secrets
from forecourt.llm.tables import read_corpus_table
from forecourt.sources.storage import materialize, release, releases_scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Null or empty text counts as too short; other nulls are ignored.

    A metric equal to its threshold passes, and duplicate rows are kept or dropped together.
    """
    return apply_quality_filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and keep the lowest id in each near-duplicate cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, and all rows sharing their ids. Rows with null text are kept.

    The containment threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``, which is null for null text. No rows are dropped.

    Secrets that overlap or start at the same offset share one placeholder.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target language distribution, giving junk and toxic text zero weight.

    ``copy`` indexes the copies of a document. Duplicate rows are sampled identically and null text is treated as
    empty. A null language or label only excludes a document from the classifier's training set.
    """
    labelled_df = labelled_domains(docs, read_corpus_table(spark, sf_dir, "labels"))
    return apply_sampling_plan(docs, mixing_plan(docs, labelled_df, DOMAIN_WEIGHTS))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("domain_mixing", mix),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs
