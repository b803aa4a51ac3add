"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, applies one operator of
``clickpulse.llm`` and returns documents again; the last returns where their
tokens lie. Between stages the documents are written as Parquet below the shared
checkpoint folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import jobs, toxicity
from clickpulse.llm.common import read_table
from clickpulse.llm.credentials import credential_spans, redacted
from clickpulse.llm.decontamination import without_passages
from clickpulse.llm.packing import pack, token_pieces
from clickpulse.llm.simhash import near_duplicates
from clickpulse.session import scratch_path, table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are toxic with a probability of 0.3 or more."""
    score = toxicity.scorer(jobs.toxicity_model(spark, data_dir))
    return docs.where(score("text")["toxicity"] < 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id stay or go together, and stay if one of them leads its
    group. Rows without an id stay.
    """
    ids = near_duplicates(docs).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("leads"))
    return docs.join(ids.where(~F.col("leads")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    return without_passages(docs, read_table(spark, data_dir, "benchmark", "item_id", "text"))


def redact_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; every document stays."""
    rows = docs.select(F.struct("*").alias("doc"), credential_spans(F.col("text")).alias("spans"))
    text = F.when(F.size("spans") == 0, F.col("doc.text")).otherwise(redacted("doc.text", "spans"))
    length = F.char_length("doc.text").cast(docs.schema["n_chars"].dataType)
    return (rows.select(F.col("doc").withField("text", text).alias("doc"))
            .select(F.col("doc").withField("n_chars", length).alias("doc")).select("doc.*"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return pack(token_pieces(docs, jobs.tokenizer_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("credentials", redact_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus_{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
