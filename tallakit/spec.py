"""Survey constants: module layout, code lists and column conventions.

Everything here is plain data. Operators take these as defaults and accept
overrides, so another survey round with a different layout only needs a
different spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Missing-value codes ("unknown", "not weighed", ...) that share numeric fields
# with real answers; one list serves every measure.
MISSING_CODES: tuple[float, ...] = (
    96, 97, 98, 99,
    996, 997, 998, 999,
    9996, 9997, 9998, 9999,
    99.96, 99.97, 99.98, 99.99,
)

# Code lists of the questionnaire: code -> label.
ZONE_LABELS = {1: "Urbano", 2: "Rural"}
WATER_LABELS = {
    11: "Agua por red pública (dentro)",
    12: "Agua por red pública (fuera)",
    13: "Agua por red pública (pilón)",
    21: "Pozo (dentro de viv.)",
    22: "Pozo (público)",
    41: "Manantial (puquio)",
    43: "Río/Acequia/Laguna",
    51: "Agua de lluvia",
    61: "Camión cisterna",
    71: "Agua embotellada",
    96: "Otro",
}
SANITATION_LABELS = {
    11: "Red pública (dentro)",
    12: "Red pública (fuera)",
    21: "Letrina mejorada (ventilada)",
    22: "Pozo séptico",
    23: "Letrina (pozo ciego)",
    24: "Letrina (flotante)",
    31: "Río/Acequia",
    32: "Sin servicio (campo)",
    96: "Otro",
}
WEALTH_LABELS = {1: "Más Pobre", 2: "Pobre", 3: "Medio", 4: "Rico", 5: "Más Rico"}
EDUCATION_LABELS = {0: "Sin Educación", 1: "Primaria", 2: "Secundaria", 3: "Superior"}
SEX_LABELS = {1: "Hombre", 2: "Mujer"}

# Display order of ordered categories.
WEALTH_ORDER = ("Más Pobre", "Pobre", "Medio", "Rico", "Más Rico")
EDUCATION_ORDER = ("Sin Educación", "Primaria", "Secundaria", "Superior")

# Department names by the first two digits of the district code (UBIGEO).
DEPARTMENTS = {
    "01": "Amazonas", "02": "Áncash", "03": "Apurímac", "04": "Arequipa",
    "05": "Ayacucho", "06": "Cajamarca", "07": "Callao", "08": "Cusco",
    "09": "Huancavelica", "10": "Huánuco", "11": "Ica", "12": "Junín",
    "13": "La Libertad", "14": "Lambayeque", "15": "Lima", "16": "Loreto",
    "17": "Madre de Dios", "18": "Moquegua", "19": "Pasco", "20": "Piura",
    "21": "Puno", "22": "San Martín", "23": "Tacna", "24": "Tumbes",
    "25": "Ucayali",
}
UNKNOWN_DEPARTMENT = "Desconocido"
GEO_SEPARATOR = " · "

# Key columns stay unprefixed; the child index of any child module becomes NINIO_IDX.
KEY_COLUMNS = ("caseid", "hhid", "hwidx", "midx", "hidx", "bidx")
CHILD_INDEX_COLUMNS = ("hwidx", "midx", "hidx", "bidx")
CHILD_INDEX = "NINIO_IDX"
# Administrative columns repeated in every module; dropped before joining.
SHARED_COLUMNS = ("id1", "qhcluster", "qhnumber", "qhhome", "qsnumero")

# Social programme rosters; each becomes a flag column programa_<lower name>.
ROSTERS = (
    "PS_BECA18", "PS_COMEDOR", "PS_PENSION65", "PS_QALIWARMA",
    "PS_TRABAJA", "PS_VL", "PS_WAWAWASI",
)
PROGRAM_TOTAL = "programas_sociales_total"

# Columns that lead the unified table, in this order, when present.
PREFERRED_ORDER = (
    "CASEID", "HHID", "NINIO_IDX", "LLAVE_NINIO", "NIVEL_REGISTRO",
    "Desnutricion_Cronica", "haz_score", "edad_meses", "sexo_nino",
    "peso_nacer_kg", "edad_madre", "talla_madre_cm", "peso_madre_kg",
    "educacion_madre", "zona", "agua", "saneamiento", "riqueza",
    "programas_sociales_total",
)

# The analytic table: one complete, labelled child per row.
ANALYTIC_COLUMNS = (
    "CASEID", "HHID", "LLAVE_NINIO", "haz_score", "edad_meses",
    "peso_nacer_kg", "talla_madre_cm", "zona", "agua", "saneamiento",
    "riqueza", "educacion_madre", "Desnutricion_Cronica",
)
MODEL_NUMERIC = ("edad_meses", "peso_nacer_kg", "talla_madre_cm")
MODEL_CATEGORICAL = ("zona", "agua", "saneamiento", "riqueza", "educacion_madre")
# Columns whose nulls make a row unusable for the statistics views.
USABLE_COLUMNS = MODEL_NUMERIC + MODEL_CATEGORICAL + ("haz_score",)
LABEL = "Desnutricion_Cronica"
STUNTING_CUTOFF = -2.0

LEVEL_CHILD, LEVEL_WOMAN, LEVEL_HOUSEHOLD = "nino", "mujer", "hogar"


@dataclass(frozen=True)
class Measure:
    """A derived numeric column: source column divided by an implied scale."""

    name: str
    source: str
    scale: float = 1.0


@dataclass(frozen=True)
class Decoding:
    """A derived label column from a coded source column."""

    name: str
    source: str
    labels: dict = field(hash=False)


@dataclass(frozen=True)
class Module:
    """One raw survey module: its table, column prefix and key columns."""

    table: str
    prefix: str
    keys: tuple[str, ...]


HOUSEHOLD_BASE = Module("hh_base", "H0", ("hhid",))
HOUSEHOLD_MODULES = (
    Module("hh_services", "RECH23", ("hhid",)),
    Module("member_anthro", "RECH5", ("hhid",)),
)
WOMAN_BASE = Module("woman_base", "M01", ("caseid",))
WOMAN_MODULES = (Module("woman_anthro", "REC42", ("caseid",)),)
CHILD_BASE = Module("child_anthro", "C44", ("caseid", "hwidx"))
CHILD_MODULES = (Module("birth_history", "REC41", ("caseid", "midx")),)
ROSTER_TABLE = "programme_rosters"

# Derived measures of the unified table (prefixed source columns).
UNIFIED_MEASURES = (
    Measure("haz_score", "C44_HW70", 100.0),
    Measure("edad_meses", "C44_HW1"),
    Measure("peso_nacer_kg", "REC41_M19", 1000.0),
    Measure("talla_madre_cm", "REC42_V438", 10.0),
    Measure("peso_madre_kg", "REC42_V437", 10.0),
    Measure("edad_madre", "M01_V012"),
)
UNIFIED_DECODINGS = (
    Decoding("sexo_nino", "REC41_B4", SEX_LABELS),
    Decoding("educacion_madre", "M01_V106", EDUCATION_LABELS),
    Decoding("zona", "H0_HV025", ZONE_LABELS),
    Decoding("agua", "RECH23_HV201", WATER_LABELS),
    Decoding("saneamiento", "RECH23_HV205", SANITATION_LABELS),
    Decoding("riqueza", "RECH23_HV270", WEALTH_LABELS),
)
