"""Corpus pipeline: from raw documents to an archive of training tokens.

Each stage takes the documents that the stage before has kept and returns
documents with the same columns; the last returns what the archive holds of each
document.  Between stages, documents are written to the cluster's shared folder,
so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import archive, curriculum, decontaminate, quality, simhash
from starmart.llm.frames import default_tokenizer, new_folder, read


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that read unlike those labelled good."""
    return quality.accept(docs, read(spark, sf_dir, "labels").where("quality = 1"))


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def unseen_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.remove_overlap(docs, read(spark, sf_dir, "benchmark"))


def mixed_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its schedule; the rows lie in training order, repeats included."""
    return curriculum.mix(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Archive the token ids in the order of the rows' files, and report what the archive holds."""
    # Files are numbered with at least five digits, so a longer name comes later.
    order = F.struct(F.length("_metadata.file_name").alias("digits"), "_metadata.file_name", "_metadata.row_index")
    try:
        docs.select(order)
    except AnalysisException:  # rows that don't come from files have no order but their ids
        order = F.col("doc_id")
    path = new_folder(spark, "training-tokens")
    archive.write_archive(docs, path, default_tokenizer("word_bpe_49k.json"), order)
    return archive.read_archive(spark, path, digest=True)


STAGES = [
    ("quality classifier", good_text),
    ("near-duplicates", distinct_text),
    ("decontamination", unseen_text),
    ("source mix", mixed_text),
    ("token archive", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < len(STAGES) - 1:
            path = new_folder(spark, "stage")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
