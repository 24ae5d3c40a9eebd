"""Exact direct-partner queries that scale to projects of any size.

Projects with at most `pair_limit` members are expanded into pairs, so a membership yields fewer than `pair_limit`
rows. Larger projects are never expanded, however many there are. Instead, each organisation has an array of its
large projects (`giants`), and intersecting two arrays gives the shared ones. Results are computed once per
distinct array, using the membership bitmaps in `rosters`. The limit does not affect the results.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantloom.network.rosters import MembershipBitmaps
from grantloom.network.teams import build_partner_pairs
from grantloom.operators.relational import (
    join_skewed,
    top_per_key,
    union_all,
    with_position,
)
from grantloom.scratch import materialise

PAIR_LIMIT = 256

_PAIR_KEYS = ["organisation_id", "partner_id"]


class Partnerships:
    """Partner relationships derived from the output of `membership.get_memberships_with_size`."""

    def __init__(self, members: DataFrame, pair_limit: int = PAIR_LIMIT):
        large_memberships = members.filter(F.col("size") > pair_limit)
        project_lists = large_memberships.groupBy("organisation_id").agg(
            F.sort_array(F.collect_list("project_id")).alias("giants")
        )
        self.has_giants = not large_memberships.isEmpty()
        # limit(0) tells the planner that the table is empty, so it can eliminate every join with it.
        self._giants = (
            materialise(project_lists) if self.has_giants else project_lists.limit(0)
        )
        self._ordinary = members.filter(F.col("size") <= pair_limit)

    @cached_property
    def pairs(self) -> DataFrame:
        """Both directions of each pair that shares projects within `pair_limit`, counted in `shared_projects`."""
        return build_partner_pairs(self._ordinary, ["project_id"])

    def with_giants(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add the array column `output_col`, listing the large projects of the organisation in column `key`."""
        joined = join_skewed(df, self._giants.toDF(key, output_col), key, "left")
        return joined.withColumn(output_col, F.coalesce(output_col, F.array()))

    def partner_counts(self) -> DataFrame:
        """Count the distinct partners of each organisation that has at least one."""
        small_only_pairs = self._with_shared_giants(self.pairs).filter(
            F.col("shared_giants") == 0
        )
        counts = small_only_pairs.select("organisation_id", F.lit(1).alias("partners"))
        if self.has_giants:
            large_project_counts = join_skewed(
                self._giants, self._rosters.member_counts(self._lists), "giants"
            )
            counts = counts.union(
                large_project_counts.select("organisation_id", F.col("members") - 1)
            )
        return counts.groupBy("organisation_id").agg(
            F.sum("partners").alias("partner_count")
        )

    def top_partners(self, count: int = 5) -> DataFrame:
        """Return each organisation's `count` most frequent partners, breaking ties by lowest id."""

        def select_top(scored: DataFrame) -> DataFrame:
            return top_per_key(
                scored,
                ["organisation_id"],
                [F.desc("shared_projects"), "partner_id"],
                count,
            )

        total_shared = (F.col("shared_projects") + F.col("shared_giants")).alias(
            "shared_projects"
        )
        top = select_top(
            self._with_shared_giants(self.pairs).select(*_PAIR_KEYS, total_shared)
        )
        if self.has_giants:
            # A partner outside the top by total shared projects cannot enter it on its large-project count alone.
            large_project_top = self._with_shared_giants(
                self._best_through_giants(count)
            )
            candidates = union_all(
                [
                    top.drop("place"),
                    large_project_top.withColumnRenamed(
                        "shared_giants", "shared_projects"
                    ),
                ]
            )
            top = select_top(
                candidates.groupBy(*_PAIR_KEYS).agg(
                    F.max("shared_projects").alias("shared_projects")
                )
            )
        return top.join(self.partner_counts(), "organisation_id").select(
            "organisation_id", "place", "partner_id", "shared_projects", "partner_count"
        )

    @property
    def _lists(self) -> DataFrame:
        return self._giants.select("giants").distinct()

    @cached_property
    def _numbered(self) -> DataFrame:
        return with_position(self._giants, [], ["organisation_id"])

    @cached_property
    def _rosters(self) -> MembershipBitmaps:
        return MembershipBitmaps(self._numbered)

    def _with_shared_giants(self, pairs: DataFrame) -> DataFrame:
        joined = self.with_giants(
            self.with_giants(pairs, "organisation_id", "ours"), "partner_id", "theirs"
        )
        return joined.select(
            *pairs.columns,
            F.size(F.array_intersect("ours", "theirs")).alias("shared_giants")
        )

    def _best_through_giants(self, count: int) -> DataFrame:
        """Return each organisation's top `count` partners by shared large projects only.

        Fetches one extra candidate because an organisation can match itself.
        """
        top = self._rosters.most_frequent(self._lists, count + 1)
        with_ids = join_skewed(
            top,
            self._numbered.selectExpr("position", "organisation_id AS partner_id"),
            "position",
        )
        return (
            join_skewed(self._giants, with_ids, "giants")
            .filter("organisation_id != partner_id")
            .select(*_PAIR_KEYS)
        )
