"""Weighted prevalence, key audit and feature importance against answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tallakit import spec
from tallakit.functions.text import normalize_key
from tallakit.ml.prepare import FeatureEncoder
from tallakit.plans import models, survey
from tallakit.sources.tables import read_table


def test_error_of_two_clusters(spark):
    rows = [("A", "1", 1.0, 1), ("A", "1", 1.0, 0), ("A", "2", 2.0, 0), ("B", "3", 1.0, 1), ("B", None, 1.0, 1), ("B", "3", 0.0, 1), ("B", "3", None, 1), ("A", "1", 1.0, None)]
    table = spark.createDataFrame(rows, "area string, cluster string, weight double, y int")
    found = {r.area: (r.children, r.clusters, r.prevalence, r.std_error) for r in survey.cluster_prevalence(table).collect()}
    # A: p = 1/4; cluster 1: (1 - 2/4) / 4 = 1/8, cluster 2: (0 - 2/4) / 4 = -1/8; sqrt(2 * 2/64) = 1/4
    assert found["A"] == (3, 2, 0.25, 0.25)
    assert found["B"] == (1, 1, 1.0, None)
    # country: p = 2/5; deviations (1 - 0.8)/5, (0 - 0.8)/5, (1 - 0.4)/5
    assert found["Nacional"][:3] == (4, 3, 0.4)
    assert found["Nacional"][3] == pytest.approx(math.sqrt(1.5 * (0.04**2 + 0.16**2 + 0.12**2)))
    heavier = survey.cluster_prevalence(table.withColumn("weight", F.col("weight") * 3)).where("area = 'Nacional'").first()
    assert heavier.std_error == pytest.approx(found["Nacional"][3])
    assert survey.cluster_prevalence(table.limit(0)).count() == 0


def test_every_row_has_one_reason(spark, odd_dir, tmp_path):
    found = {r.module: r for r in survey.module_key_audit(spark, odd_dir, str(tmp_path)).collect()}
    assert set(found) == {rule.table for rule in survey.KEY_RULES}
    assert found["hh_base"].orphan == 0
    for name, r in found.items():
        assert r.n_rows == r.null_key + r.repeated + r.orphan + r.usable == read_table(spark, odd_dir, name).count()
    women = read_table(spark, odd_dir, "woman_base", position=False).select(normalize_key("caseid").alias("k"))
    assert found["woman_base"].null_key == women.where("k IS NULL").count()
    assert found["woman_base"].repeated == women.where("k IS NOT NULL").count() - women.where("k IS NOT NULL").distinct().count()
    kept = spark.read.parquet(f"{tmp_path}/woman_base")
    assert kept.count() == found["woman_base"].n_rows - found["woman_base"].usable and {"module", "reason", "caseid"} <= set(kept.columns)


class HeightOnly:
    """Scores by mother's height alone."""

    def score(self, rows):
        return rows.withColumn("probability", -F.col("features")[2])


def test_only_the_predictor_in_use_matters(spark):
    rows = [(f"k{i}", int(i % 10 < 3), float(i), 3.0, 170.0 - 10 * (i % 10 < 3) - i % 7, "Urbano", "a", "b", "c", "d") for i in range(600)]
    table = spark.createDataFrame(rows, ["LLAVE_NINIO", spec.LABEL, *spec.MODEL_NUMERIC, *spec.MODEL_CATEGORICAL])
    encoder = FeatureEncoder().fit(table)
    found = models.permuted_importance(table, HeightOnly(), encoder).collect()
    again = models.permuted_importance(table.repartition(7).orderBy("edad_meses"), HeightOnly(), encoder).collect()
    assert found == again
    assert found[0].predictor == "talla_madre_cm" and found[0].base_auc == 1.0 and 0.4 < found[0].importance < 0.6
    assert all(r.importance == 0 for r in found[1:]) and [r["rank"] for r in found] == list(range(1, 9))
