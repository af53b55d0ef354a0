"""From raw documents to token counts of a clean training corpus.

Each stage takes the documents that the one before kept, written as Parquet and
read again, and returns those it keeps with the same columns; the last one
returns what they are encoded to.

Null texts count as empty ones. Repeated rows are judged each, and rows that
share an id are kept or dropped together from the near copies on. An empty
table gives an empty result. Other columns are passed on, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airq.llm import bpe, decontamination, quality, simhash, toxicity
from airq.llm.common import table, without
from airq.session import scratch_dir


def judged(docs: DataFrame, model, predicted: int) -> DataFrame:
    """The documents for which ``model`` predicts so; columns named like the model's results stay as they are."""
    names = [f"column_{i}" for i in range(len(docs.columns))]
    scored = quality.score_texts(docs.toDF(*names), model, names[docs.columns.index("text")])
    return scored.where(F.col("predicted") == predicted).select(names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.learned_toxicity(docs, table(spark, data_dir, "labels"))
    return judged(docs, model, 0)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents of poor quality."""
    model = quality.learned_quality(docs, table(spark, data_dir, "labels"))
    return judged(docs, model, 1)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_duplicates(docs)
    return without(docs, "doc_id", groups.where("doc_id != component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    return without(docs, "doc_id", decontamination.benchmark_leaks(docs, table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left, with digests of the ids and of the text decoded from them."""
    return bpe.token_digests(docs, bpe.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
