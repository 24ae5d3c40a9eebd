"""Tests for the ML models: held-out quality, data leakage, reproducibility and edge cases."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantloom.learning import classification, contributions, matching, segments, themes
from grantloom.operators.catalogue import project_parents
from grantloom.operators.curation import parse_amounts
from grantloom.plans import learning as plans
from grantloom.plans.sql import build_statement
from grantloom.sinks.folder import OutputFolder
from grantloom.sources.tables import Tables
from tests.comparing import assert_same, to_records, rows
from tests.plans import max_avg_rows_per_task

CLASSIFIERS = [
    (
        plans.classify_project_cluster,
        "project_labels",
        "known_parent",
        "predicted_parent",
    ),
    (plans.infer_activity_type, "organisation_labels", "known_type", "predicted_type"),
]


def read_report(spark, output_dir) -> list[dict]:
    return to_records(OutputFolder(spark, str(output_dir)).read("report"))


@pytest.mark.parametrize("query, view, known, predicted", CLASSIFIERS)
def test_every_row_gets_a_label_seen_in_training(
    query, view, known, predicted, spark, data_dir, db
):
    result_df = query(spark, data_dir)
    assert_same(result_df.drop(predicted), db.sql(build_statement(view)))
    training_labels = {
        row[known] for row in to_records(result_df) if not row["held_out"]
    } - {None}
    assert {row[predicted] for row in to_records(result_df)} <= training_labels


@pytest.mark.parametrize("query, view, known, predicted", CLASSIFIERS)
def test_classifiers_beat_majority_class_baseline(
    query, view, known, predicted, spark, supplied_dir, tmp_path
):
    labelled_rows = [
        row
        for row in to_records(query(spark, supplied_dir, str(tmp_path)))
        if row[known]
    ]
    ((majority_label, _),) = Counter(
        row[known] for row in labelled_rows if not row["held_out"]
    ).most_common(1)
    held_out_rows = [row for row in labelled_rows if row["held_out"]]
    accuracy = fmean(row[known] == row[predicted] for row in held_out_rows)
    baseline = fmean(row[known] == majority_label for row in held_out_rows)
    assert accuracy > baseline + 0.3
    expected = {
        "held_out_rows": len(held_out_rows),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert_same(read_report(spark, tmp_path), [expected])


def test_cluster_funding_prefers_known_clusters(spark, data_dir, db):
    db.register("classified", plans.classify_project_cluster(spark, data_dir).toArrow())
    expected = db.sql(f"""
        SELECT programme, coalesce(known_parent, predicted_parent) AS parent_name,
               count(DISTINCT project_id) AS project_count, sum(greatest(ec_contribution, 0)) AS funding,
               sum(if(known_parent IS NULL, greatest(ec_contribution, 0), 0)) AS inferred_funding
        FROM ({build_statement("curated")}) JOIN classified USING (project_id)
        GROUP BY ALL""")
    assert_same(plans.cluster_funding_by_programme(spark, data_dir), expected)


def test_held_out_rows_do_not_leak_into_training(table):
    held_out_row = {
        "organisation_id": 5,
        "project_id": 5,
        "org_name": "U",
        "activity_type": "HES",
        "ec_contribution": "9",
    }
    training_row = {
        "organisation_id": 6,
        "project_id": 6,
        "activity_type": "PRC",
        "ec_contribution": "100",
    }
    for input_rows, label, estimate in [
        ([held_out_row], None, None),
        ([held_out_row, training_row], "PRC", 100),
    ]:
        participations_df = parse_amounts(table("participations", input_rows))
        assert set(
            rows(
                classification.infer_activity_type(participations_df), "predicted_type"
            )
        ) == {(label,)}
        estimates_df = contributions.estimate_contribution(
            participations_df, table("projects", [])
        )
        assert set(rows(estimates_df, "estimate")) == {(estimate,)}


def test_every_participation_gets_an_estimate(spark, data_dir, db):
    result_df = plans.estimate_contribution(spark, data_dir)
    projection = "row_id, ec_contribution AS amount, coalesce(project_id % 5 = 0, false) AS held_out"
    assert_same(
        result_df.drop("estimate"),
        db.sql(build_statement("curated")).select(projection),
    )
    assert all(0 < estimate < math.inf for (estimate,) in rows(result_df, "estimate"))


def test_estimates_beat_median_baseline(spark, supplied_dir, tmp_path):
    grants = to_records(
        plans.estimate_contribution(spark, supplied_dir, str(tmp_path)).filter(
            "amount > 0"
        )
    )
    median_amount = median(
        float(row["amount"]) for row in grants if not row["held_out"]
    )
    error = fmean(
        abs(math.log(row["estimate"] / float(row["amount"])))
        for row in grants
        if row["held_out"]
    )
    baseline = fmean(
        abs(math.log(median_amount / float(row["amount"])))
        for row in grants
        if row["held_out"]
    )
    assert error < 0.6 * baseline
    (reported_errors,) = rows(
        read_report(spark, tmp_path), "log_error", "baseline_log_error"
    )
    assert reported_errors == pytest.approx((error, baseline), rel=1e-3)


def test_segments_are_compact(spark, data_dir, db, tmp_path):
    result_df = plans.organisation_segments(spark, data_dir, str(tmp_path))
    assert_same(
        result_df.drop("segment"), db.sql(build_statement("organisation_features"))
    )
    labelled = np.array(rows(result_df, "segment", *segments.FEATURES)).reshape(-1, 5)
    sizes = Counter(labelled[:, 0])
    assert (
        dict(rows(read_report(spark, tmp_path), "segment", "organisation_count"))
        == sizes
    )
    if sizes:
        labels = labelled[:, 0].astype(int)
        points = labelled[:, 1:] / labelled[:, 1:].std(axis=0)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(6)]
        )
        assert (
            ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
        ).mean() > 0.98
        assert ((points - centroids[labels]) ** 2).sum() < 0.5 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_segments_do_not_depend_on_partitioning(spark, supplied_dir):
    participations_df = Tables(spark, supplied_dir).curated()
    repartitioned_df = participations_df.repartition(5, "organisation_id")
    assert_same(
        segments.segment_organisations(repartitioned_df),
        segments.segment_organisations(participations_df),
    )


def test_handles_fewer_organisations_than_segments(table):
    for roles, expected_count in [
        (["participant"] * 3, 1),
        (["participant", "coordinator"], 2),
    ]:
        input_rows = [
            {"organisation_id": n, "project_id": 1, "partner_role": role}
            for n, role in enumerate(roles)
        ]
        segmented_df = segments.segment_organisations(
            parse_amounts(table("participations", input_rows))
        )
        assert len(set(rows(segmented_df, "segment"))) == expected_count


def test_topic_matches_are_the_top_scoring_projects(spark, data_dir, db):
    def get_distinct_words(title: str) -> list[str]:
        return list(dict.fromkeys(re.findall(r"[^\W_]+", title.lower())))

    projects = dict(
        rows(
            db.sql(build_statement("unique_projects")).filter("title IS NOT NULL"),
            "project_id",
            "title",
        )
    )
    active_filter = "status IN ('Open', 'Forthcoming') AND ccm2_id IS NOT NULL AND topic_title IS NOT NULL"
    topics = dict(
        rows(
            db.sql(build_statement("calls_catalogue")).filter(active_filter),
            "ccm2_id",
            "topic_title",
        )
    )
    doc_freq = Counter(
        word for title in projects.values() for word in get_distinct_words(title)
    )
    weights = {
        word: math.log1p(len(projects) / count) ** 2 for word, count in doc_freq.items()
    }

    def extract_features(title: str) -> tuple[set, float]:
        known_words = [word for word in get_distinct_words(title) if word in weights]
        window_size = matching.WORD_PAIR_WINDOW + 1
        pairs = {
            frozenset((word, other))
            for n, word in enumerate(known_words)
            for other in known_words[n : n + window_size]
        }
        return pairs, math.sqrt(sum(map(weights.get, known_words)))

    project_features = {key: extract_features(title) for key, title in projects.items()}
    matches = defaultdict(list)
    for ccm2_id, _, project_id, score in rows(
        plans.match_topics_to_projects(spark, data_dir)
    ):
        matches[ccm2_id].append((project_id, score))
    assert matches.keys() == topics.keys()
    for ccm2_id, topic_matches in matches.items():
        topic_pairs, topic_norm = extract_features(topics[ccm2_id])
        scores = {
            key: max(
                (
                    sum(map(weights.get, pair)) / topic_norm / project_norm
                    for pair in topic_pairs & project_pairs
                ),
                default=0,
            )
            for key, (project_pairs, project_norm) in project_features.items()
        }
        assert list(dict(topic_matches).values()) == pytest.approx(
            sorted(scores.values(), reverse=True)[:5]
        )
        assert [score for _, score in topic_matches] == pytest.approx(
            [scores[key] for key, _ in topic_matches]
        )


def test_task_count_scales_with_word_pair_count(spark, monkeypatch):
    monkeypatch.setattr("grantloom.operators.relational.ROWS_PER_TASK", 4000)
    title_expr = (
        "concat_ws(' ', transform(sequence(0, 7), n -> string(10000 + 8 * id + n)))"
    )
    projects_df = spark.range(400).selectExpr(
        "id AS row_id", "id AS project_id", f"{title_expr} AS title"
    )
    catalogue_df = spark.range(3).selectExpr(
        "id AS ccm2_id", "'Open' AS status", f"{title_expr} AS topic_title"
    )
    matches_df = matching.match_topics_to_projects(catalogue_df, projects_df)
    assert {
        row.ccm2_id: row.project_id for row in matches_df.collect() if row.place == 1
    } == {0: 0, 1: 1, 2: 2}
    assert max_avg_rows_per_task(matches_df) <= 4000


def test_matched_projects_tend_to_share_topic_cluster(spark, supplied_dir, tmp_path):
    plans.match_topics_to_projects(spark, supplied_dir, str(tmp_path))
    (metrics,) = read_report(spark, tmp_path)
    assert metrics["pairs_with_parents"] > 100 and metrics["equal_parent_share"] > 0.4


def test_themes_account_for_all_funding(spark, data_dir, db):
    totals_df = (
        plans.project_themes(spark, data_dir)
        .groupBy("country")
        .agg(F.sum("project_count"), F.sum("funding"))
    )
    participations = db.sql(build_statement("curated")).filter(
        "country IS NOT NULL AND project_id IS NOT NULL"
    )
    expected = participations.aggregate(
        "country, count(DISTINCT project_id), sum(greatest(ec_contribution, 0))"
    )
    assert rows(totals_df) == rows(expected)


def test_themes_align_with_known_clusters(spark, supplied_dir):
    tables = Tables(spark, supplied_dir)
    parents_df = project_parents(tables["projects"], tables["call_clusters"]).dropna()
    contingency = Counter(
        rows(
            themes.assign_themes(tables["projects"]).join(parents_df, "project_id"),
            "theme",
            "parent_name",
        )
    )
    majority_counts = {
        theme: count for (theme, _), count in reversed(contingency.most_common())
    }
    assert sum(majority_counts.values()) / contingency.total() > 0.45


def test_rare_words_determine_label_in_large_vocabulary(spark):
    common_words_expr = "concat_ws(' ', transform(sequence(0, 999), n -> concat('w', id DIV 2, 'x', n)))"
    filler_df = spark.range(600).selectExpr(
        f"{common_words_expr} AS text",
        "if(id % 2 = 0, 'a', 'b') AS known",
        "false AS held_out",
    )
    rare_word_rows = [
        ("kiwi weka", "a", False),
        ("tui kea", "b", False),
        ("kiwi weka", None, True),
        ("tui kea", None, True),
    ]
    examples_df = filler_df.union(
        spark.createDataFrame(
            rare_word_rows, "text string, known string, held_out boolean"
        )
    )
    predictions_df = classification.predict_labels(
        examples_df, "text", "known", "predicted"
    ).filter("held_out")
    assert rows(predictions_df, "text", "predicted") == [
        ("kiwi weka", "a"),
        ("tui kea", "b"),
    ]


def test_assigns_theme_to_title_with_single_rare_word(table):
    titles = ["soil health", "soil carbon", "xylography", "", None]
    projects_df = table(
        "projects",
        [
            {"project_id": project_id, "title": title}
            for project_id, title in enumerate(titles)
        ],
    )
    assert rows(
        themes.assign_themes(projects_df, count=2, iterations=1).dropna(), "project_id"
    ) == [(0,), (1,), (2,)]
