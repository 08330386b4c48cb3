"""A training corpus from raw documents, stage by stage.

Every stage takes the documents that the one before kept and is written before the next begins:
text unlike trusted text goes, one document of each near-duplicate group stays, documents that
repeat benchmark items go, sources are mixed to their target weights, and the mix is shuffled into shards.

A stage first removes the intermediate tables of earlier ones.  So its input has to be written, not only planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflat.llm.components import remove_stored
from eventflat.llm.contamination import drop_contaminated
from eventflat.llm.mixing import mixed_documents
from eventflat.llm.near_duplicates import drop_near_duplicates
from eventflat.llm.quality import drop_low_quality
from eventflat.llm.sharding import shuffle_into_shards
from eventflat.session import new_work_dir


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    remove_stored(spark)
    return drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    remove_stored(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    remove_stored(spark)
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    remove_stored(spark)
    return mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    remove_stored(spark)
    return shuffle_into_shards(docs, ["doc_id", "text"])


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables_dir``; the result is read from the last one's files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
