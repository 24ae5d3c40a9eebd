"""Distributed wrapper induction and main-text extraction for HTML pages.

Each host's pages are salted by hash into groups of a few hundred (the `share` column). This spreads a skewed host,
even one with a third of all pages, across the cluster, and makes grouping and alignment order depend only on the data.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantloom.llm.batches import map_column, split_batches
from grantloom.llm.extraction.content import extract_main_text
from grantloom.llm.extraction.markup import Element, parse
from grantloom.llm.extraction.wrappers import Pattern
from grantloom.llm.text import null_to_empty
from grantloom.operators.relational import join_skewed, union_all
from grantloom.scratch import materialise, staged
from grantloom.session import configured

_WRAPPER_SCHEMA = "host string, wrapper string"
_PAGES_PER_SHARE = 500
_MERGE_GROUPS = 1024
_ALIGNMENTS_PER_PRUNE = 64
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host`, serialised for `Pattern.loads`. The result is independent of partitioning.

    Only page outlines, in which each text is replaced by its signature, are shuffled, and duplicate pages count once.
    There is no limit on the number of patterns. A class name or id used by only one of a host's pages says nothing
    about the template, so that element is aligned by tag, which keeps such names from accumulating in the wrapper.
    """

    def extract_outlines(html: pa.Array) -> list[list]:
        outlines, labels = [], []
        for page in map(parse, html.to_pylist()):
            outlines.append(page.outline())
            labels.append(
                sorted(
                    {
                        element.label
                        for element in page.walk()
                        if element.label != element.tag
                    }
                )
            )
        return [outlines, labels]

    def build_pattern(row: dict) -> Pattern:
        page = Element.from_outline(row["outline"])
        page.drop_names(set(row["own_labels"] or ()))
        return Pattern.of(page)

    host_pages = pages.select(_extract_host(), null_to_empty("html").alias("html"))
    parsed = map_column(
        host_pages, "html", "outline string, labels array<string>", extract_outlines
    ).distinct()
    with configured(pages.sparkSession, _SHUFFLE_CLEANUP_CONF), staged(
        parsed
    ) as distinct_pages:
        outlines = distinct_pages.withColumn("page", F.xxhash64("outline"))
        unique_labels = (
            outlines.select("host", "page", F.explode("labels").alias("label"))
            .groupBy("host", "label")
            .agg(F.count("*").alias("pages"), F.min("page").alias("page"))
            .filter("pages = 1")
            .groupBy("host", "page")
            .agg(F.collect_list("label").alias("own_labels"))
        )
        salted = _add_salt(
            outlines.drop("labels"), F.col("page"), _compute_salt_counts(outlines)
        )
        partial_wrappers = _align_salted_groups(
            salted.join(unique_labels, ["host", "page"], "left"),
            "outline",
            build_pattern,
        )
        return materialise(merge_wrappers(partial_wrappers))


def merge_wrappers(wrappers: DataFrame) -> DataFrame:
    """Merge any number of wrappers into one `wrapper` per `host`, e.g. to combine an earlier crawl with a new one."""
    for salt in (F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_GROUPS)), F.lit(0)):
        salted = wrappers.select("host", salt.alias("share"), "wrapper")
        wrappers = _align_salted_groups(
            salted, "wrapper", lambda row: Pattern.loads(row["wrapper"])
        )
    return wrappers


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Replace each page's `html` with its main `text`, using the given wrappers or ones inferred from `pages`.

    Pages are shuffled once into salted groups. Each group receives one copy of its host's wrapper, whatever its size.

    Null or empty HTML, and pages without an article, produce an empty string. Pages whose `url` is null or has no
    host are treated as a single host. If a host has no wrapper, each of its pages is processed on its own. Long pages
    are not truncated, every input row produces one output row, and an existing `text` column is overwritten.
    """
    current_wrapper = {}

    def extract_batch(inputs: pa.ListArray) -> list[list[str | None]]:
        nonlocal current_wrapper
        texts = []
        for host, html, wrapper_json in inputs.to_pylist():
            if html is None:
                current_wrapper = {host: Pattern.loads(wrapper_json)}
                texts.append(None)
            else:
                page = parse(html)
                texts.append(
                    extract_main_text(
                        page, current_wrapper.get(host) or Pattern.of(page)
                    )
                )
        return [texts]

    page, host_pages = F.col("page"), pages.select(
        F.struct("*").alias("page"), _extract_host()
    )
    salt_counts = _compute_salt_counts(host_pages)
    salted = _add_salt(
        host_pages,
        F.xxhash64(F.to_json(page.dropFields("html")), "page.html"),
        salt_counts,
    )
    all_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)
    ).alias("share")
    host_wrappers = join_skewed(
        infer_wrappers(pages) if wrappers is None else wrappers,
        salt_counts,
        "host",
        "left",
    )
    combined = union_all(
        [salted, host_wrappers.select("host", all_salts, "wrapper")]
    ).repartition("host", "share")
    html_col = F.when(page.isNotNull(), null_to_empty("page.html"))
    inputs = combined.sortWithinPartitions("host", "share", page.isNotNull()).select(
        page.dropFields("html").alias("page"),
        F.array("host", html_col, "wrapper").alias("inputs"),
    )
    extracted = map_column(inputs, "inputs", "text string", extract_batch).filter(
        "text IS NOT NULL"
    )
    return extracted.select(page.withField("text", F.col("text")).alias("page")).select(
        "page.*"
    )


def _compute_salt_counts(df: DataFrame) -> DataFrame:
    num_salts = F.ceil(F.count("*") / _PAGES_PER_SHARE).alias("shares")
    return materialise(df.groupBy("host").agg(num_salts).filter("shares > 1"))


def _add_salt(df: DataFrame, row_hash: Column, salt_counts: DataFrame) -> DataFrame:
    return (
        join_skewed(df, salt_counts, "host", "left")
        .withColumn("share", F.zeroifnull(F.pmod(row_hash, "shares")))
        .drop("shares")
    )


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(
            null_to_empty("url"), r"^(?:[^/]*//)?(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    ).alias("host")


def _align_salted_groups(
    df: DataFrame, text: str, expression: Callable[[dict], Pattern]
) -> DataFrame:
    """Build one wrapper per `host` and `share` by aligning the patterns of the group's rows in hash order."""
    sorted_df = df.repartition("host", "share").sortWithinPartitions(
        "host", "share", F.xxhash64(text), text
    )
    return sorted_df.mapInArrow(
        partial(_align_sequentially, text, expression), _WRAPPER_SCHEMA
    )


def _align_sequentially(
    text: str, expression: Callable[[dict], Pattern], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for chunk in split_batches(batches, text) for row in chunk.to_pylist())
    for (host, _), group_rows in groupby(rows, itemgetter("host", "share")):
        patterns = map(expression, group_rows)
        wrapper = next(patterns)
        for num_aligned, pattern in enumerate(patterns, 1):
            wrapper.absorb(pattern)
            if num_aligned % _ALIGNMENTS_PER_PRUNE == 0:
                wrapper.forget_passing_texts()
        wrapper.forget_passing_texts()
        yield pa.record_batch({"host": [host], "wrapper": [wrapper.dumps()]})
