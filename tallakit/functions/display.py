"""Columns behind the prediction form: age in words, measurement flags, risk band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallakit.functions.text import _col

MODERATE_RISK_FLOOR = 0.4


def _unit(n: Column, one: str, many: str) -> Column:
    return F.concat(n.cast("string"), F.when(n == 1, F.lit(f" {one}")).otherwise(F.lit(f" {many}")))


def age_text(months) -> Column:
    """Age in months as Spanish years and months with singular forms; 0 is a newborn."""
    m = _col(months)
    whole = F.when(m == F.floor(m), m.cast("long"))
    y, r = F.floor(whole / 12).cast("long"), F.pmod(whole, F.lit(12))
    return (
        F.when(whole.isNull(), F.lit(None).cast("string"))
        .when(whole == 0, F.lit("Recién nacido"))
        .when(y == 0, _unit(r, "mes", "meses"))
        .when(r == 0, _unit(y, "año", "años"))
        .otherwise(F.concat(_unit(y, "año", "años"), F.lit(" y "), _unit(r, "mes", "meses")))
    )


def birth_weight_flag(kg) -> Column:
    w = _col(kg)
    return F.when(w < 2.5, F.lit("Bajo peso al nacer")).when(w >= 3.0, F.lit("Peso adecuado"))


def mother_height_flag(cm) -> Column:
    h = _col(cm)
    return F.when(h < 145, F.lit("Talla baja")).when(h >= 150, F.lit("Talla adecuada"))


def risk_band(p, threshold) -> Column:
    """High risk at or above the decision threshold, moderate from 0.4, else low."""
    prob = _col(p)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (
        F.when(prob >= t, F.lit("Alto Riesgo"))
        .when(prob >= F.lit(MODERATE_RISK_FLOOR), F.lit("Riesgo Moderado"))
        .when(prob.isNotNull(), F.lit("Bajo Riesgo"))
    )
