"""The operations of this package over the tables of a data folder, as functions of (spark, folder).

They read ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` whole.
Tokenizer files lie in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadscope.llm.decontaminate import mark_passages
from spreadscope.llm.language_model import score_texts
from spreadscope.llm.near_documents import near_duplicate_groups
from spreadscope.llm.near_vectors import link_vectors
from spreadscope.llm.packing import pack_documents
from spreadscope.llm.page_text import extract_text
from spreadscope.llm.personal_data import KINDS, find_personal_data
from spreadscope.llm.repeated_passages import remove_repeats
from spreadscope.llm.sampled_pieces import load_pieces, sample_pieces
from spreadscope.llm.token_files import read_token_files, write_token_files
from spreadscope.llm.toxicity import learn_toxicity, sample_labels, score_toxicity
from spreadscope.llm.vector_codes import encode_vectors
from spreadscope.llm.whitening import whiten
from spreadscope.session import scratch_dir

TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = extract_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_ids_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids, read them back by key, and report place, length and checksum."""
    documents = _table(spark, folder, "documents")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    files = scratch_dir(spark, "tokens")
    shards = write_token_files(documents, files, tokenizer, end_id=2, blanks_split=True)
    return read_token_files(documents, files, shards, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, with their edits and place."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    marked = mark_passages(documents, _table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.inline("passages"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of every document into pieces."""
    return sample_pieces(_table(spark, folder, "documents"), load_pieces(tokenizer_file("piece_bpe_32k.model")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document as repeats of earlier passages, and a digest of the rest."""
    kept = remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict forms, and all spans."""
    found = find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.begin, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    strict = F.filter("spans", lambda s: s.by_pattern)
    counts = [counted(k) for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embedding vectors with a cosine of at least 0.93."""
    return link_vectors(_table(spark, folder, "embeddings"))


def near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a similarity of at least 0.8."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model learnt from six of seven folds."""
    return score_texts(_table(spark, folder, "documents"), held_out=_fold(7) == 2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier learnt from three of four folds of the labels."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labelled = documents.join(sample_labels(_table(spark, folder, "labels").where(_fold(4) != 2)), "doc_id")
    scored = score_toxicity(documents, learn_toxicity(labelled), into="score")
    return scored.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every embedding vector, with its error and that of its label."""
    found = encode_vectors(_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    codes = found.codes.checkpoint()
    by_label = codes.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("group"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding vector on the eight strongest directions, a row for each.

    A constant added to all components would change none of these figures, so none is added.
    """
    found = whiten(_table(spark, folder, "embeddings"))
    share = F.array(*[F.lit(x) for x in found.explained]).cast("array<double>")
    rows = found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of the documents in sequences of 1024 tokens, with a checksum of its ids."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        packed = pack_documents(_table(spark, folder, "documents"), file.read(), end_id=2)
    return packed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "sequence_id", F.col("offset").cast("long").alias("offset"))
