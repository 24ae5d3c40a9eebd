"""Apply per-document decisions without shuffling the many documents that they do not affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.operators.bloom import BloomFilter
from grantloom.operators.relational import first_per_key
from grantloom.scratch import materialise


def split_by_bloom_filter(
    docs: DataFrame, key: Column, exceptions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `row_key` may be in the materialised table `exceptions`, and all other rows.

    Each row is wrapped in a `doc` struct. Ids are tested against a Bloom filter during the scan, so false positives
    increase as the filter saturates.
    """
    may_match = BloomFilter(
        exceptions.select("row_key.doc_id"), ["doc_id"]
    ).may_contain("doc_id")
    doc = F.struct("*").alias("doc")
    return docs.filter(may_match).select(doc, key.alias("row_key")), docs.filter(
        ~may_match
    ).select(doc)


def repeat_rows(
    docs: DataFrame, key: Column, plan: DataFrame, most: int | None = None
) -> DataFrame:
    """Repeat each row of `docs`, with all its columns, by the number of `copies` in `plan`. Zero drops the row.

    Copies are summed over rows that share a `row_key` and capped at `most`. They all come from a single,
    deterministically chosen row.
    """
    total_copies = F.least(F.sum("copies"), F.lit(most).cast("long")).alias("copies")
    counts = materialise(
        plan.groupBy("row_key").agg(F.count("*").alias("rows"), total_copies)
    )
    default_copies = counts.agg(F.mode("copies", deterministic=True)).first()[0] or 0
    exceptions = counts.filter(
        (F.col("rows") > 1) | (F.col("copies") != default_copies)
    )
    candidates, unmatched = split_by_bloom_filter(docs, key, exceptions)
    deduplicated = first_per_key(
        candidates, ["row_key"], [F.to_json(F.col("doc").dropFields("text"))]
    )
    with_copies = deduplicated.join(exceptions.hint("merge"), "row_key", "left").select(
        "doc", "copies"
    )
    copies = F.array_repeat(
        F.lit(0), F.coalesce("copies", F.lit(default_copies)).cast("int")
    )
    return (
        with_copies.unionByName(unmatched, allowMissingColumns=True)
        .select("doc", F.explode(copies))
        .select("doc.*")
    )
