"""Stratified split, feature encoder, class weights and SMOTE laws on built rows."""

import math

import pytest

from tallakit.ml.prepare import FeatureEncoder, class_test_counts, class_weights, stratified_split


@pytest.mark.parametrize("n0,n1", [(0, 0), (1, 0), (7, 3), (9, 1), (100, 13), (1234, 157), (3, 3)])
def test_class_test_counts(n0, n1):
    k0, k1 = class_test_counts(n0, n1)
    assert k0 + k1 == math.ceil(0.2 * (n0 + n1) - 1e-9)
    assert abs(k0 - 0.2 * n0) <= 1 and abs(k1 - 0.2 * n1) <= 1


def _children(spark, n=200):
    rows = [(f"k{i:04d}", int(i % 7 == 0), float(i % 13), "a" if i % 2 else "b") for i in range(n)]
    return spark.createDataFrame(rows, "LLAVE_NINIO string, Desnutricion_Cronica int, x double, c string")


def test_split_laws(spark):
    df = _children(spark)
    split = stratified_split(df).collect()
    assert len(split) == 200 and len({r["LLAVE_NINIO"] for r in split}) == 200
    test = [r for r in split if r["split"] == "test"]
    assert len(test) == 40
    positives = sum(r["Desnutricion_Cronica"] for r in test)
    assert abs(positives - 0.2 * 29) <= 1
    again = {r["LLAVE_NINIO"]: r["split"] for r in stratified_split(df.repartition(5)).collect()}
    assert again == {r["LLAVE_NINIO"]: r["split"] for r in split}


def test_encoder_scales_and_zeroes_unseen(spark):
    train = spark.createDataFrame([(1.0, "a"), (3.0, "b")], "x double, c string")
    enc = FeatureEncoder(numeric=("x",), categorical=("c",)).fit(train)
    rows = spark.createDataFrame([(1.0, "a"), (3.0, "z")], "x double, c string")
    got = [r[0] for r in rows.select(enc.features()).collect()]
    assert got == [[-1.0, 1.0, 0.0], [1.0, 0.0, 0.0]]
    assert FeatureEncoder.from_json(enc.to_json()).categories == {"c": ["a", "b"]}


def test_class_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "label int")
    w = {r["label"]: r for r in class_weights(df).collect()}
    assert w[0]["balanced_weight"] == pytest.approx(8 / 12) and w[1]["balanced_weight"] == pytest.approx(2.0)
    assert w[1]["pos_weight"] == pytest.approx(3.0) and w[0]["pos_weight"] == 1.0
