"""Tests that rule and signature discovery jobs find patterns injected into synthetic traffic."""

import random
import re
from pathlib import Path
from urllib.parse import unquote

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reqsift.operators import signature_mining
from reqsift.operators.rules import SEVERITY_WEIGHTS
from reqsift.operators.signatures import SIGNATURES
from reqsift.plans import engine, signatures
from tests.comparing import collect_sorted_tuples
from tests.traffic import FRAGMENTS, add_rows, make_vector


def test_clustering_recovers_injected_families_and_rules(spark, tmp_path):
    rng = random.Random(5)
    traits = (
        [None] * 600
        + ["post_empty_body"] * 50
        + ["url_num_dots"] * 30
        + ["url_entropy"] * 20
    )
    rows = [
        make_vector(
            n,
            int(trait is not None),
            method_get=float(rng.random() < 0.7),
            body_length=None,
        )
        | ({trait: 4.0} if trait else {})
        for n, trait in enumerate(traits)
    ]
    detected_rows = [make_vector(-n, 1, query_has_sqli=9.0) for n in range(1, 40)]
    data_dir = add_rows(tmp_path, test_vectors=rows + detected_rows)
    clusters_df = engine.cluster_missed_attacks(
        spark, data_dir, tmp_path / "out", families=3
    )
    assert all(
        row.traits[0] == f"high {row.suggested_feature}"
        for row in clusters_df.collect()
    )
    summary_df = clusters_df.select(
        "request_count",
        "suggested_feature",
        "caught_requests",
        "new_false_alarms",
        "feature_has_rule",
    )
    assert collect_sorted_tuples(summary_df) == [
        (20, "url_entropy", 20, 0, True),
        (30, "url_num_dots", 30, 0, False),
        (50, "post_empty_body", 50, 0, False),
    ]


def test_suggests_medium_severity_when_only_combined_features_indicate_attack(
    spark, tmp_path
):
    risky_ext = {"url_has_risky_ext": 2.0}
    dots = {"url_num_dots": 2.0}
    cases = [(0, risky_ext), (0, dots), (0, {}), (1, risky_ext | dots)]
    rows = [
        make_vector(n, label, **features)
        for n, (label, features) in enumerate(cases * 20)
    ]
    data_dir = add_rows(tmp_path, test_vectors=rows)
    (family,) = engine.cluster_missed_attacks(spark, data_dir).collect()
    assert (family.suggested_feature, family.suggested_severity) == (
        "url_num_dots",
        "MEDIUM",
    )
    assert (family.caught_requests, family.new_false_alarms) == (20, 0)


def test_families_cover_all_false_negatives_and_report_correct_rule_counts(
    spark, sample_data, tmp_path
):
    families = engine.cluster_missed_attacks(spark, sample_data, tmp_path).collect()
    engine.score_requests(spark, sample_data, tmp_path)
    unflagged = pd.read_parquet(tmp_path / "predictions.parquet").query(
        "predicted == 0"
    )
    members = pd.read_parquet(tmp_path / "family_members.parquet")
    assert sorted(members.request_id) == sorted(
        unflagged.query("label == 1").request_id
    )
    sizes = {row.family: row.request_count for row in families}
    assert sizes == dict(members.family.value_counts())
    families_with_rule = [row for row in families if row.suggested_feature]
    assert len(families_with_rule) >= 5
    for row in families_with_rule:
        weight = SEVERITY_WEIGHTS[row.suggested_severity]
        predicate = f"{row.suggested_feature} > {row.suggested_threshold!r} and score + {weight} >= 5"
        assert (
            len(members.query(f"family == {row.family} and {predicate}"))
            == row.caught_requests
        )
        assert (
            len(unflagged.query(f"label == 0 and {predicate}")) == row.new_false_alarms
        )


def test_empty_input_yields_no_suggestions(spark, no_traffic):
    assert engine.cluster_missed_attacks(spark, no_traffic).collect() == []
    assert signatures.suggest_new_signatures(spark, no_traffic).collect() == []


def test_single_missed_attack_forms_one_family(spark, tmp_path):
    data_dir = add_rows(tmp_path, test_vectors=[make_vector(1, 1)])
    assert collect_sorted_tuples(
        engine.cluster_missed_attacks(spark, data_dir).select("request_count")
    ) == [(1,)]


def test_phrase_regex_matches_source_text(spark):
    rng = random.Random(2)
    fragments = [*FRAGMENTS, "\x00", "Ab3" * 20, "1234567890", "[", "^", "$"]
    texts = ["".join(rng.choices(fragments, k=4)) for _ in range(300)]
    phrase_col = F.explode(
        signature_mining.extract_phrases(signature_mining.shape("text"))
    )
    df = spark.createDataFrame(pa.table({"text": texts}))
    for text, phrase in df.select("text", phrase_col).collect():
        assert re.search(signature_mining.as_regex(phrase), text), (phrase, text)


@pytest.mark.parametrize("broadcast_limit", [0, signature_mining.MAX_BROADCAST_PHRASES])
def test_injected_payload_yields_one_signature(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(signature_mining, "MAX_BROADCAST_PHRASES", broadcast_limit)
    rng = random.Random(4)
    rows = [
        {
            "request_id": n,
            "label": int(n % 10 == 0),
            "url_path": rng.choice(["/shop", "/help"]),
            "body": f"item={rng.choice(['hat', 'cup'])}"
            + ("%60whoami%60" if n % 10 == 0 else ""),
        }
        for n in range(500)
    ]
    data_dir = add_rows(tmp_path, parsed_requests=rows)
    (suggestion,) = signatures.suggest_new_signatures(spark, data_dir).collect()
    assert re.search(suggestion.regex, "x=`whoami`")
    assert (
        suggestion.new_attacks,
        suggestion.held_out_attacks,
        suggestion.new_false_alarms,
    ) == (50, 10, 0)


def test_suggested_signatures_report_correct_counts_and_generalize_to_holdout(
    spark, sample_data
):
    requests = pd.read_parquet(Path(sample_data) / "parsed_requests.parquet")
    parts = requests[["url_path", "query_string", "body"]].fillna("")
    texts = parts.url_path + "?" + parts.query_string + " " + parts.body
    unflagged = [
        (unquote(text), label)
        for text, label in zip(texts, requests.label, strict=True)
        if not any(
            re.search(s.regex, variant)
            for s in SIGNATURES
            for variant in (text, unquote(text))
        )
    ]
    suggestions = signatures.suggest_new_signatures(spark, sample_data).collect()
    for row in suggestions:
        labels = [label for text, label in unflagged if re.search(row.regex, text)]
        assert (row.new_attacks, row.new_false_alarms) == (
            labels.count(1),
            labels.count(0),
        )
    matched_labels = [
        label
        for text, label in unflagged
        if any(re.search(r.regex, text) for r in suggestions)
    ]
    assert matched_labels.count(1) == sum(row.added_attacks for row in suggestions)
    assert matched_labels.count(1) > 0.5 * sum(label == 1 for _, label in unflagged)
    held_out_attacks = sum(row.held_out_attacks for row in suggestions)
    assert held_out_attacks > 9 * sum(row.held_out_false_alarms for row in suggestions)
