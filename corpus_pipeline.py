"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is checkpointed
to Parquet before the next stage starts, so losing an executor never requires recomputing more than one stage.

Texts are never truncated, and empty input produces empty output. Null and blank texts fail the quality rules,
repeated rows count as exact duplicates, and a null id or source is treated as a regular value. Extra columns pass
through, except that `n_chars`, `text_sha256`, `ids`, `n_tokens` and `lossless` are recomputed and `decoded` is dropped.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm import exact_dedup, mixing, quality
from grantloom.llm.jaccard.join import drop_near_duplicates
from grantloom.llm.queries import MIXTURE, production_tokenizer
from grantloom.llm.text import null_to_empty
from grantloom.operators.relational import repartition_small_input
from grantloom.scratch import IterationCheckpoint
from grantloom.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are short, repetitive or lose too much text to cleaning.

    Null and blank texts count as too short. Duplicate rows get the same result, and a null source is a separate host.
    """
    return quality.clean_documents(repartition_small_input(docs)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest.

    Ties are broken by lowest id, nulls last. Duplicate rows collapse to one, and a null text is treated as empty.
    """
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (shingle Jaccard similarity threshold 0.75), keeping the lowest id in each cluster.

    Null ids sort last. Texts with no words never match other documents, and duplicate rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    A null source sorts last. Texts with no words are dropped, and long texts are never split.
    """
    return mixing.mix_corpus(docs, MIXTURE)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SHA-256 hash, token `ids` and token count. `lossless` flags an exact round trip.

    A null text is treated as empty and has no tokens. Each input row yields one output row, even if long or duplicated.
    """
    hashed_df = repartition_small_input(docs).withColumn(
        "text_sha256", F.sha2(null_to_empty("text"), 256)
    )
    metrics = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": F.sha2("decoded", 256) == F.col("text_sha256"),
    }
    return (
        production_tokenizer()
        .round_trip(hashed_df)
        .withColumns(metrics)
        .drop("decoded")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the data directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--save", required=True, help="new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.save)
