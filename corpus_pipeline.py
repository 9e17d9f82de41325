"""Cleans the documents of a data folder for training and cuts them into pieces.

STAGES lists (name, function).  Each function takes (spark, docs, folder) and returns the
documents that stay, with the columns of ``docs``; the last returns their pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscope.llm.decontaminate import mark_passages
from spreadscope.llm.near_documents import near_duplicate_groups
from spreadscope.llm.personal_data import mask_personal_data
from spreadscope.llm.queries import TOXIC_FROM, tokenizer_file
from spreadscope.llm.sampled_pieces import load_pieces, sample_pieces
from spreadscope.llm.toxicity import learn_toxicity, sample_labels, score_toxicity
from spreadscope.session import scratch_dir

ADDED = "pipeline_result"  # replaces a column of that name while a stage runs


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that a classifier learnt from ``labels`` rejects."""
    labels = sample_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model, into=ADDED).where(F.col(ADDED) < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are one document.  Documents without an id all stay.
    """
    kept = near_duplicate_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a passage of ``benchmark``."""
    marked = mark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into=ADDED)
    return marked.where(F.size(ADDED) == 0).select(docs.columns)


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count their characters anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One sampled segmentation of each document: doc_id, pieces, n_pieces, lossless."""
    return sample_pieces(docs, load_pieces(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", drop_benchmark_passages),
    ("personal_data", mask_personal),
    ("pieces", cut_into_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"pipeline-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
