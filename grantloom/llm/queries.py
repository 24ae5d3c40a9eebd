"""Named queries that run the corpus operators with production settings, given a SparkSession and a data directory.

The directory contains `documents`, `labels`, `pages`, `conversations` and `embeddings`, each a Parquet file or directory.
"""

import os
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantloom.llm import chat, exact_dedup, mixing, quality, sharding
from grantloom.llm.bpe import ByteLevelTokenizer
from grantloom.llm.clustering import cluster_vectors
from grantloom.llm.extraction.pages import extract_text
from grantloom.llm.jaccard.join import cluster_near_duplicates
from grantloom.llm.language import LanguageProfiles
from grantloom.llm.manifest import Manifest, leaf_digest
from grantloom.llm.pitman_yor.training import learn
from grantloom.llm.text import null_to_empty
from grantloom.llm.toxicity import ToxicityModel
from grantloom.operators.relational import repartition_small_input
from grantloom.scratch import materialise

MIXTURE = mixing.MixtureConfig(
    mixing.cycling_weights([3, 1, 2]), budget=1.5, max_copies=2
)
SHARD_TREE = sharding.ShardTree.even(regions=2, racks=4, shards=5)
RECORD_OVERHEAD_BYTES = 16
VOCABULARY_FILE = "byte_bpe_50k.json"


@cache
def production_tokenizer(folder: str | None = None) -> ByteLevelTokenizer:
    """Load and cache the tokenizer from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return ByteLevelTokenizer.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and links, at a Jaccard threshold of 0.75 over 5-word shingles."""
    return cluster_near_duplicates(_texts(spark, data_dir)).drop("row_key", "class_key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate."""
    pages_df = repartition_small_input(
        _table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extract_text(pages_df).withColumn("n_chars", F.length("text").cast("long"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return (
        production_tokenizer(tokenizer_dir)
        .round_trip(_texts(spark, data_dir))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            _sha256(F.btrim(F.to_json("ids"), F.lit("[]"))).alias("ids_sha256"),
            _sha256("decoded").alias("decoded_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% `held_out` fold."""
    held_out = _in_fold(0, of=5)
    model = ToxicityModel.fit(
        _table(spark, data_dir, "documents"),
        _table(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(_texts(spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained without the 25% `held_out` fold."""
    held_out = _in_fold(2, of=4)
    profiles = LanguageProfiles.learn(
        repartition_small_input(_table(spark, data_dir, "documents")).filter(~held_out)
    )
    return profiles.identify(_texts(spark, data_dir).withColumn("held_out", held_out))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it is kept after boilerplate removal."""
    return quality.assess_quality(
        repartition_small_input(_table(spark, data_dir, "documents"))
    ).drop("row_key", "removed_lines")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    # A literal streaming source path must be a directory, whereas a glob can also match a single file.
    duplicates_df = exact_dedup.find_duplicates(
        spark, f"{data_dir}/{{documents}}.parquet"
    )
    return duplicates_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to after adding one to the first rack.

    Null text is treated as empty: its size is just the record overhead and its checksum is 0.
    """
    text_bytes = null_to_empty("text").cast("binary")
    records_df = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    expanded_tree = SHARD_TREE.expanded(SHARD_TREE.shards[0])
    return sharding.assign_shards(records_df, SHARD_TREE).withColumn(
        "grown_shard", expanded_tree.shard_of("doc_id")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.plan_mix(_table(spark, data_dir, "documents"), MIXTURE).drop(
        "row_key"
    )


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, then return digests of the turns and loss-mask text parsed back from the output."""
    parsed_turns = F.col("parsed")
    loss_text = F.col("trained")
    lines = F.transform(
        parsed_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        chat.format_chats(turns_df)
        .withColumns(
            {
                "parsed": chat.parse_turns(F.col("formatted")),
                "trained": chat.extract_loss_text(F.col("segments")),
            }
        )
        .select(
            "conv_id",
            F.size(parsed_turns).cast("long").alias("n_turns"),
            _sha256(F.concat_ws("", lines)).alias("turns_sha256"),
            F.length(loss_text).cast("long").alias("loss_chars"),
            _sha256(loss_text).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "valid",
            "complete",
        )
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and perplexity under a model trained without the 20% `held_out` fold."""
    held_out = _in_fold(1, of=5)
    texts_df = _texts(spark, data_dir)
    model = learn(texts_df.filter(~held_out))
    train_tokens = F.lit(model.totals.tokens).cast("long").alias("train_tokens")
    return model.score(texts_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def manifest_digests(docs_df: DataFrame, claimed_text_col: str = "text") -> DataFrame:
    """Build a Merkle tree over all documents, then verify each against the root using the text in `claimed_text_col`."""
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = leaf_digest(*fields, F.col("text"))
    claimed_leaf = F.when(
        ~F.col(claimed_text_col).eqNullSafe(F.col("text")),
        leaf_digest(*fields, F.col(claimed_text_col)),
    )
    proofs_df = Manifest(
        docs_df.select(
            "source", "doc_id", leaf.alias("leaf"), claimed_leaf.alias("claimed")
        )
    ).proofs()
    siblings = F.concat_ws(
        "", F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    )
    return proofs_df.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        _sha256(siblings).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, returning its squared distance and the per-cluster and total inertia.

    An inertia that overflows a 64-bit integer is null.
    """
    centroids_df, assignments_df = cluster_vectors(
        _table(spark, data_dir, "embeddings")
    )
    cluster_stats_df = materialise(
        centroids_df.select(
            "cluster",
            F.col("cluster_inertia").try_cast("long"),
            centroids_df.agg(F.sum("cluster_inertia"))
            .scalar()
            .try_cast("long")
            .alias("inertia"),
            _sha256(F.array_join(F.col("centroid").cast("array<string>"), ",")).alias(
                "centroid_sha256"
            ),
        )
    )
    # Safe to broadcast: the stats have only one row per cluster.
    return assignments_df.join(F.broadcast(cluster_stats_df), "cluster").select(
        "vec_id", "cluster", "distance", *cluster_stats_df.columns[1:], "measured"
    )


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        _table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _sha256(text: Column | str) -> Column:
    return F.sha2(text, 256)
