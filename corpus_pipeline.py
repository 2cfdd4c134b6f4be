"""Prepares a corpus of documents for language-model training.

``STAGES`` lists the steps in order.  Each takes (spark, documents, data
folder) and returns the documents it keeps or changes; ``run`` applies them all
and stores what each returns, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.contamination import find_contamination
from hitlog.llm.mixing import mix_documents
from hitlog.llm.quality import fit_on_labels, quality_score
from hitlog.llm.credentials import redact_secrets
from hitlog.llm.simhash import near_duplicates
from hitlog.llm.tables import numbered, read_documents, stored
from hitlog.sources.tables import read_dataset


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = fit_on_labels(docs, read_dataset(spark, sf_dir, "labels"))
    return docs.where(quality_score(model, "text") >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.  Documents without words
    form one group."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(copies, "row_id", "left_anti").select("row.*")


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark item."""
    rows = numbered(docs)
    found = find_contamination(rows.select(F.col("row_id").alias("doc_id"), "row.text"), read_dataset(spark, sf_dir, "benchmark"))
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("row_id")), "row_id", "left_anti").select("row.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its target weight allows, over up to two
    epochs; adds ``epoch`` and ``epoch_words``."""
    return mix_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", redact),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
