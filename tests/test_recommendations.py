"""Tests for the broadcast load that partner recommendations put on the driver."""

from grantloom.network.recommendations import recommend_partners
from tests.comparing import rows
from tests.plans import get_operator_metrics


def test_candidates_above_broadcast_threshold_are_not_broadcast(strained, written):
    broadcast_threshold, min_row_bytes = 256 << 10, 16
    strained.conf.set("spark.sql.autoBroadcastJoinThreshold", str(broadcast_threshold))
    suggestions_df = recommend_partners(
        strained.range(6000).selectExpr(
            "id AS organisation_id", "id DIV 3 AS project_id"
        )
    )
    assert len(suggestions_df.collect()) == 5 * 6000
    assert rows(
        suggestions_df.filter("organisation_id = 4"), "place", "partner_id"
    ) == list(enumerate([0, 1, 2, 6, 7], 1))
    assert (
        max(
            get_operator_metrics(
                [*written, suggestions_df], "BroadcastExchange", "numOutputRows"
            )
        )
        * min_row_bytes
        <= broadcast_threshold
    )
    assert strained.conf.get("spark.sql.autoBroadcastJoinThreshold") == str(
        broadcast_threshold
    )
