"""A bitmap index of the members of very large projects, so that they can be queried without enumerating pairs.

Organisations are numbered, and a project has one bitmap for each page of positions in which it has a member.
A query over a list of projects, the array column `giants`, combines their bitmaps page by page. The work is thus
partitioned by project list and page, and each row represents up to 32,768 partners.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantloom.operators.relational import join_skewed, top_per_key, union_all
from grantloom.scratch import materialise

# The number of bits in one of Spark's bitmaps.
PAGE = 32_768

RANGE_QUERY_COLUMNS = ["giants", "start", "end", "wanted"]


class MembershipBitmaps:
    """Bitmap index built from organisations with their large projects (`giants`) and a zero-based `position`."""

    def __init__(self, indexed_orgs: DataFrame):
        position = F.col("position")
        self._bitmaps = materialise(
            indexed_orgs.select(position, F.explode("giants").alias("giant"))
            .groupBy("giant", _page_index(position).alias("page"))
            .agg(F.bitmap_construct_agg(position % PAGE).alias("bitmap"))
        )

    def member_counts(self, project_lists: DataFrame) -> DataFrame:
        """Count the distinct `members` across the projects of each list."""
        pages = (
            self._look_up(self._pages(project_lists))
            .groupBy("giants", "page")
            .agg(F.bitmap_or_agg("bitmap").alias("any"))
        )
        return pages.groupBy("giants").agg(
            F.sum(F.bitmap_count("any")).alias("members")
        )

    def most_frequent(self, project_lists: DataFrame, count: int) -> DataFrame:
        """Return the `position` of each list's `count` most frequent members, breaking ties by lower position."""

        @F.arrow_udf("array<struct<bit:int,shared:int>>")
        def find_top_bits(pages: pa.Array) -> pa.Array:
            results = []
            for bitmaps in pages:
                shared_counts = np.zeros(PAGE, np.int32)
                for bitmap in bitmaps.as_py():
                    shared_counts += np.unpackbits(
                        np.frombuffer(bitmap, np.uint8), count=PAGE, bitorder="little"
                    )
                set_bits = np.flatnonzero(shared_counts)
                top_bits = set_bits[
                    np.argsort(-shared_counts[set_bits], kind="stable")[:count]
                ]
                results.append(
                    [
                        {"bit": bit, "shared": int(shared_counts[bit])}
                        for bit in top_bits.tolist()
                    ]
                )
            return pa.array(
                results, pa.list_(pa.struct({"bit": pa.int32(), "shared": pa.int32()}))
            )

        pages = (
            self._look_up(self._pages(project_lists))
            .groupBy("giants", "page")
            .agg(F.collect_list("bitmap").alias("all"))
        )
        candidates = pages.select("giants", "page", F.inline(find_top_bits("all")))
        top_members = top_per_key(
            candidates, ["giants"], [F.desc("shared"), "page", "bit"], count
        )
        return top_members.select(
            "giants", (F.col("page") * PAGE + F.col("bit")).alias("position")
        )

    def first_outsiders(self, range_queries: DataFrame) -> DataFrame:
        """Return the `position` of each project list's first `wanted` non-members in [`start`, `end`)."""

        @F.arrow_udf("array<int>")
        def find_unset_bits(bitmaps: pa.Array, bounds: pa.Array) -> pa.Array:
            results = []
            for bitmap, (start_bit, end_bit, limit) in zip(bitmaps, bounds.to_pylist()):
                bits = np.unpackbits(
                    np.frombuffer(bitmap.as_buffer(), np.uint8),
                    count=end_bit,
                    bitorder="little",
                )
                results.append(
                    start_bit
                    + np.flatnonzero(bits[start_bit:] == 0)[:limit].astype(np.int32)
                )
            return pa.array(results, pa.list_(pa.int32()))

        page = F.col("page")
        first_page = _page_index(F.col("start"))
        last_page = _page_index(F.col("end") - 1)
        occupied_pages = self._pages(range_queries).filter(
            page.between(first_page, last_page)
        )
        # A page without a bitmap has no members, so a few pages after the start and after each occupied page suffice.
        anchor_pages = union_all(
            [range_queries.withColumn("page", first_page), occupied_pages.drop("giant")]
        )
        lookahead_pages = F.sequence(
            page, F.least(page + _page_index(F.col("wanted")) + 1, last_page)
        )
        pages = union_all(
            [
                self._look_up(occupied_pages),
                anchor_pages.withColumn("page", F.explode(lookahead_pages)),
            ]
        )
        start_bit = F.greatest(F.col("start") - page * PAGE, F.lit(0))
        end_bit = F.least(F.col("end") - page * PAGE, F.lit(PAGE))
        preceding_count = F.sum(F.size("bits")).over(
            Window.partitionBy(*RANGE_QUERY_COLUMNS).orderBy(page)
        ) - F.size("bits")
        return (
            pages.groupBy(*RANGE_QUERY_COLUMNS, page)
            .agg(
                find_unset_bits(
                    F.bitmap_or_agg("bitmap"), F.array(start_bit, end_bit, "wanted")
                ).alias("bits")
            )
            .withColumn(
                "bits",
                F.slice(
                    "bits",
                    1,
                    F.greatest(F.col("wanted") - preceding_count, F.lit(0)).cast("int"),
                ),
            )
            .select("*", F.explode("bits").alias("bit"))
            .select(
                *RANGE_QUERY_COLUMNS, (page * PAGE + F.col("bit")).alias("position")
            )
        )

    def _pages(self, project_lists: DataFrame) -> DataFrame:
        pages_by_project = self._bitmaps.groupBy("giant").agg(
            F.collect_list("page").alias("page")
        )
        with_pages = join_skewed(
            project_lists.withColumn("giant", F.explode("giants")),
            pages_by_project,
            "giant",
        )
        return with_pages.withColumn("page", F.explode("page"))

    def _look_up(self, pages: DataFrame) -> DataFrame:
        return join_skewed(pages, self._bitmaps, ["giant", "page"])


def get_first_positions(range_queries: DataFrame) -> DataFrame:
    """Return the first `wanted` positions in [`start`, `end`), like `MembershipBitmaps.first_outsiders` without exclusions.

    Positions are generated in chunks, so no row holds more than a page of them.
    """
    last_position = F.least("end", F.col("start") + F.col("wanted")) - 1
    chunks = range_queries.withColumn(
        "position", F.explode(F.sequence("start", last_position, F.lit(PAGE)))
    )
    return chunks.withColumn(
        "position",
        F.explode(
            F.sequence("position", F.least(last_position, F.col("position") + PAGE - 1))
        ),
    )


def _page_index(position: Column) -> Column:
    return F.floor(position / PAGE)
