"""The corpus operators applied to whole tables, each with its production settings.

Every job takes the session and the folder of the tables and returns one
DataFrame; digests that make results easy to compare are derived here from what
the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import langid, toxicity
from clickpulse.llm.common import is_held_out, read_table
from clickpulse.llm.credentials import find_credentials
from clickpulse.llm.curve import pack_along_curve
from clickpulse.llm.decontamination import find_passages
from clickpulse.llm.infilling import MIDDLE, PREFIX, fill_in_middle, part, restored
from clickpulse.llm.nearest import best_matches
from clickpulse.llm.packing import pack, token_pieces
from clickpulse.llm.pages import extract_pages
from clickpulse.llm.simhash import near_duplicates
from clickpulse.llm.substrings import remove_repeats


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near-duplicates."""
    groups = near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return pack(token_pieces(docs, tokenizer_file()))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learned from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(~is_held_out(F.col("doc_id")))
    return toxicity.fit(read_table(spark, data_dir, "documents", "doc_id", "text"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it is rejected (from 0.3 on)."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    scored = docs.select("doc_id", toxicity.scorer(toxicity_model(spark, data_dir))("text").alias("s"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("s.toxicity").alias("score"),
                         (F.col("s.toxicity") >= 0.3).cast("int").alias("predicted"), "s.passages")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document's text, learned from those that are not held out."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    known = read_table(spark, data_dir, "documents", "doc_id", "text", "lang").where(~is_held_out(F.col("doc_id")))
    return langid.identify(docs, langid.fit(known)).withColumn("held_out", is_held_out(F.col("doc_id")))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's text holds credentials, with counts and a digest of those in known formats."""
    found = find_credentials(read_table(spark, data_dir, "documents", "doc_id", "text"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts,
                        F.sha2(_span_list(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    return best_matches(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_pages(read_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "container")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, exact or slightly edited."""
    return find_passages(read_table(spark, data_dir, "documents", "doc_id", "text"),
                         read_table(spark, data_dir, "benchmark", "item_id", "text"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats strings of 100 bytes that start earlier, and a digest of what remains."""
    left = remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    removed = (F.col("n_bytes") - F.octet_length("kept")).cast("bigint")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a fill-in-the-middle example: its form, the lengths of its parts, and digests of the example and of the text read back from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents", "doc_id", "text"))
    output, form = F.col("output"), F.col("form")
    lengths = [F.when(form != "plain", F.char_length(part(output, mark)).cast("bigint")).alias(name)
               for mark, name in ((PREFIX, "prefix_chars"), (MIDDLE, "middle_chars"))]
    return examples.select("doc_id", "n", "form", *lengths, F.sha2(output, 256).alias("output_sha256"),
                           F.sha2(restored(output, form), 256).alias("restored_sha256"))


def related_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of up to 4096 tokens that hold related documents."""
    return pack_along_curve(read_table(spark, data_dir, "documents", "doc_id", "text"), tokenizer_file())
