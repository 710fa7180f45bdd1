"""The corpus pipeline: from raw documents to tokens for training.

``STAGES`` names the steps in their order.  Each takes (spark, docs, folder of
input tables) and works on all documents the step before it kept.  ``run``
writes every stage's result to the shared work folder and reads it back, so a
lost executor repeats no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import bpe, decontamination, exact_dedup, simhash_dedup, toxicity
from blotter.session import materialize
from blotter.sources.tables import table_path

STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("exact dedup", exact_dedup.drop_copies),
    ("near dedup", simhash_dedup.drop_near_copies),
    ("decontamination", decontamination.drop_contaminated),
    ("tokens", bpe.tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents that every filter keeps, with the documents' columns."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
