"""Tests for the prediction models, evaluated on held-out rows."""

import json
from itertools import product
from statistics import mean

from docforge.plans.predictions import (
    infer_country,
    predict_rejections,
    score_documents,
)
from tests import brute_force
from tests.awkward_tables import TABLES, at, item, reply, tweet
from tests.support import (
    collect_as_dict,
    read_table_rows,
    collect_row_counts,
    write_tables,
)


def test_rejected_documents_get_higher_risk_scores(spark, medium, output):
    rows = predict_rejections(spark, medium, output).collect()
    labelled = [row for row in rows if row.refused is not None]
    assert 0.15 < sum(row.held_out for row in rows) / len(labelled) < 0.25
    rejected_risks, stored_risks = (
        [row.risk for row in labelled if row.held_out and row.refused is label]
        for label in (True, False)
    )
    auc = mean((a > b) + (a == b) / 2 for a, b in product(rejected_risks, stored_risks))
    assert auc >= 0.85
    rescored_df = score_documents(spark, medium, f"{output}/rejection_model")
    assert collect_as_dict(rescored_df, "id", "risk") == {
        row.id: row.risk for row in rows
    }


def test_predictive_feature_is_retained_among_high_cardinality_keys(spark, output):
    wide_json = json.dumps({f"key {i}": 0 for i in range(66_000)})
    docs = [
        (key, '{"score":"high"}' if key % 2 else '{"score":1234567}')
        for key in range(400)
    ]
    docs += [(400 + key, f'{{"more":{wide_json},"own {key}":0}}') for key in range(3)]
    items = [item(str(key), 400 if key % 2 and key < 400 else 201) for key, _ in docs]
    input_dir = write_tables(
        output, docs=docs, responses=[(1, "docs_raw", 0, at(0), 200, reply(*items))]
    )
    risks = collect_as_dict(predict_rejections(spark, input_dir), "id", "risk")
    assert risks[0] < 0.1 and risks[1] > 0.9


def test_all_documents_are_scored_and_duplicates_get_equal_risk(spark, awkward):
    rows = {row.id: row for row in predict_rejections(spark, awkward).collect()}
    assert set(rows) == {key for key, jsn in TABLES["docs"] if jsn is not None}
    labels = {key: row.refused for key, row in rows.items() if row.refused is not None}
    assert labels == {3: True, -3: False}
    assert all(0 <= row.risk <= 1 for row in rows.values())
    assert rows[1].risk == rows[2**40].risk


def test_risk_defaults_to_one_half_without_responses(spark, output):
    input_dir = write_tables(output, docs=[(1, "{}")], responses=[])
    assert collect_row_counts(predict_rejections(spark, input_dir)) == {
        (1, None, False, 0.5): 1
    }


def test_countries_are_predicted_for_all_points(spark, medium):
    rows = infer_country(spark, medium).collect()
    geotagged = (
        row for row in read_table_rows(medium, "tweets") if row["location"] is not None
    )
    geometries = {
        row["id"]: brute_force.parse_wkt(row["location"]) or {} for row in geotagged
    }
    point_ids = [
        key
        for key, g in geometries.items()
        if g.get("type") == "Point" and g["coordinates"]
    ]
    assert sorted(row.tweet_id for row in rows) == sorted(point_ids)
    training_labels = {row.known_country_id for row in rows if not row.held_out} - {
        None
    }
    assert {row.predicted_country_id for row in rows} <= training_labels
    correct = [
        row.predicted_country_id == row.known_country_id for row in rows if row.held_out
    ]
    assert mean(correct) >= 0.8


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def predict(name, get_country):
        keys = map(str, range(60))
        tweets = [
            tweet(key, where=f"POINT({key} 0)", country=get_country(key))
            for key in keys
        ]
        input_dir = write_tables(
            tmp_path / name, tweets=tweets, countries=TABLES["countries"]
        )
        return infer_country(spark, input_dir).collect()

    held_out_ids = {
        row.tweet_id for row in predict("first", lambda _: 1) if row.held_out
    }
    relabelled = predict("second", lambda key: 2 if key in held_out_ids else 1)
    assert held_out_ids and {row.predicted_country_id for row in relabelled} == {1}


def test_outlier_point_gets_a_prediction_if_any_country_is_known(spark, tmp_path):
    for name, country, expected in (("known", 1, 1), ("dangling", 99, None)):
        tweets = [
            tweet("example", where="POINT(-180 -90)", country=country),
            tweet("another", where="POINT(-180 -90)", country=country),
            tweet("remote", where="POINT(1e30 999)"),
        ]
        input_dir = write_tables(
            tmp_path / name, tweets=tweets, countries=TABLES["countries"]
        )
        assert collect_row_counts(
            infer_country(spark, input_dir), "predicted_country_id"
        ) == {(expected,): 3}
