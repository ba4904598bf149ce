"""DuckDB statements of what the module jobs return (see ``sqltext``)."""

from __future__ import annotations

from tallakit import spec
from tallakit.plans import sqltext as q


def _first(table: str, select: str, keys: str) -> str:
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT {select}, row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY _pos) AS _rn FROM {q.ordered(table)}) WHERE _rn = 1)")


FIRST_WOMEN = _first("woman_base", f"{q.nkey('caseid')} AS CASEID, {q.nkey('hhid')} AS HHID",
                     q.nkey("caseid"))

STUNTING_BY_WEALTH_SQL = f"""
WITH kids AS {_first('child_anthro', f"{q.nkey('caseid')} AS CASEID, {q.nkey('hwidx')} AS idx, {q.scaled('hw70', 100)} AS haz", f"{q.nkey('caseid')}, {q.nkey('hwidx')}")},
homes AS {_first('hh_services', f"{q.nkey('hhid')} AS HHID, {q.decode('hv270', spec.WEALTH_LABELS)} AS riqueza", q.nkey('hhid'))}
SELECT riqueza, sum(y)::BIGINT AS cases, count(*)::BIGINT AS total, sum(y) / count(*) AS rate
FROM (SELECT h.riqueza, {q.label('k.haz')} AS y
      FROM kids k JOIN {FIRST_WOMEN} w ON k.CASEID = w.CASEID JOIN homes h ON w.HHID = h.HHID)
WHERE y IS NOT NULL AND riqueza IS NOT NULL
GROUP BY riqueza
"""

BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    f"{q.blank(c)} AS {c}" for c in
    ["hhid", "id1", "hv201", "hv205", "hv270", "hv271", "hv206", "hv207", "shregion"]) + " FROM hh_services"

NORMALIZE_KEYS_SQL = (f"SELECT {q.nkey('caseid')} AS caseid, {q.nkey('hhid')} AS hhid, "
                      "id1, v001, v012, v106, v008, v024, v025, ubigeo, v005 FROM woman_base")

SENTINEL_TO_NULL_SQL = (f"SELECT {q.nkey('caseid')} AS CASEID, {q.nkey('hwidx')} AS NINIO_IDX, "
                        + ", ".join(f"{q.sentinel(c)} AS {c}" for c in
                                    ["hw1", "hw2", "hw3", "hw70", "hw71", "hw72"])
                        + " FROM child_anthro")

RESCALE_MEASURES_SQL = (f"SELECT {q.nkey('caseid')} AS CASEID, {q.nkey('hwidx')} AS NINIO_IDX, "
                        f"{q.scaled('hw70', 100)} AS haz_score, {q.sentinel('hw1')} AS edad_meses "
                        "FROM child_anthro")

DECODE_LABELS_SQL = (f"SELECT {q.nkey('hhid')} AS HHID, {q.decode('hv201', spec.WATER_LABELS)} AS agua, "
                     f"{q.decode('hv205', spec.SANITATION_LABELS)} AS saneamiento, "
                     f"{q.decode('hv270', spec.WEALTH_LABELS)} AS riqueza FROM hh_services")

STUNTING_LABEL_SQL = (f"SELECT {q.nkey('caseid')} AS CASEID, {q.nkey('hwidx')} AS NINIO_IDX, "
                      f"{q.scaled('hw70', 100)} AS haz_score, {q.label(q.scaled('hw70', 100))} "
                      "AS Desnutricion_Cronica FROM child_anthro")

COMPLETE_CASES_SQL = (f"SELECT * FROM (SELECT {q.nkey('caseid')} AS CASEID, {q.sentinel('v437')} AS v437, "
                      f"{q.sentinel('v438')} AS v438 FROM woman_anthro) "
                      "WHERE CASEID IS NOT NULL AND v437 IS NOT NULL AND v438 IS NOT NULL")

SUSPECT_VALUES_SQL = (f"SELECT value, count(*)::BIGINT AS n FROM (SELECT {q.num('v438')} AS value "
                      "FROM woman_anthro) WHERE value > 2000 GROUP BY value")



def _JOIN_CLEAN(t, cols, keys):
    body = ", ".join(f"{q.nkey(c)} AS {c.upper()}" if c in keys else f"{q.blank(c)} AS {c}" for c in cols)
    return f"(SELECT {body} FROM {t})"


JOIN_INNER_MODULES_SQL = (
    "SELECT a.HHID, a.hv025, b.hv201, b.hv205, b.hv270 FROM "
    f"{_JOIN_CLEAN('hh_base', ['hhid', 'hv025'], ['hhid'])} a JOIN "
    f"{_JOIN_CLEAN('hh_services', ['hhid', 'hv201', 'hv205', 'hv270'], ['hhid'])} b ON a.HHID = b.HHID")

JOIN_COMPOSITE_KEY_SQL = (
    "SELECT b.CASEID, b.MIDX AS NINIO_IDX, b.m19, c.hw1, c.hw70 FROM "
    f"{_JOIN_CLEAN('birth_history', ['caseid', 'midx', 'm19'], ['caseid', 'midx'])} b JOIN "
    f"{_JOIN_CLEAN('child_anthro', ['caseid', 'hwidx', 'hw1', 'hw70'], ['caseid', 'hwidx'])} c "
    "ON b.CASEID = c.CASEID AND b.MIDX = c.HWIDX")

JOIN_HIERARCHY_INNER_SQL = (
    "SELECT c.CASEID, c.HWIDX AS NINIO_IDX, w.HHID, c.hw70, w.v106, h.hv025 FROM "
    f"{_JOIN_CLEAN('child_anthro', ['caseid', 'hwidx', 'hw70'], ['caseid', 'hwidx'])} c JOIN "
    f"{_JOIN_CLEAN('woman_base', ['caseid', 'hhid', 'v106'], ['caseid', 'hhid'])} w ON c.CASEID = w.CASEID JOIN "
    f"{_JOIN_CLEAN('hh_base', ['hhid', 'hv025'], ['hhid'])} h ON w.HHID = h.HHID")

_FLAGS = ", ".join(
    f"max(CASE WHEN r = '{r}' THEN 1 ELSE 0 END)::INTEGER AS programa_{r.lower()}" for r in spec.ROSTERS)
_TOTAL = " + ".join(f"programa_{r.lower()}" for r in spec.ROSTERS)

PROGRAM_FLAGS_SQL = (
    f"SELECT *, ({_TOTAL})::INTEGER AS programas_sociales_total FROM ("
    f"SELECT HHID, {_FLAGS} FROM (SELECT {q.nkey(q.blank('hhid'))} AS HHID, {q.blank('roster')} AS r "
    "FROM programme_rosters) WHERE HHID IS NOT NULL GROUP BY HHID)")

ATTACH_FLAGS_SQL = (
    "SELECT h.HHID, " + ", ".join(f"coalesce(f.programa_{r.lower()}, 0)::INTEGER AS programa_{r.lower()}"
                                  for r in spec.ROSTERS)
    + ", coalesce(f.programas_sociales_total, 0)::INTEGER AS programas_sociales_total FROM "
    f"(SELECT DISTINCT {q.nkey('hhid')} AS HHID FROM hh_base) h LEFT JOIN ({PROGRAM_FLAGS_SQL}) f "
    "ON h.HHID = f.HHID")

_GEO = q.num("ubigeo")
_UBIGEO = (f"(CASE WHEN {_GEO} = floor({_GEO}) AND abs({_GEO}) < 1e15 "
           f"THEN printf('%06d', {_GEO}::BIGINT) END)")

GEO_CODES_SQL = (f"SELECT HHID, u AS UBIGEO, substr(u, 1, 2) AS dept_cod, substr(u, 1, 4) AS prov_cod, "
                 f"u AS dist_cod FROM (SELECT {q.nkey('hhid')} AS HHID, {_UBIGEO} AS u FROM hh_base)")

_DEPT = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in spec.DEPARTMENTS.items())

GEO_LABELS_SQL = (
    "SELECT HHID, d AS departamento, d || ' · Prov ' || substr(u, 3, 2) AS provincia, "
    "d || ' · Prov ' || substr(u, 3, 2) || ' · Dist ' || substr(u, 5, 2) AS distrito FROM ("
    f"SELECT HHID, u, coalesce(CASE substr(u, 1, 2) {_DEPT} END, 'Desconocido') AS d FROM "
    f"(SELECT {q.nkey('hhid')} AS HHID, {_UBIGEO} AS u FROM hh_base))")

_MONTHS = q.sentinel("hw1")

AGE_TEXT_SQL = f"""
SELECT CASEID, NINIO_IDX, m AS edad_meses,
  CASE WHEN m IS NULL OR m <> floor(m) THEN NULL
       WHEN m = 0 THEN 'Recién nacido'
       WHEN y = 0 THEN r || CASE WHEN r = 1 THEN ' mes' ELSE ' meses' END
       WHEN r = 0 THEN y || CASE WHEN y = 1 THEN ' año' ELSE ' años' END
       ELSE y || CASE WHEN y = 1 THEN ' año' ELSE ' años' END || ' y ' ||
            r || CASE WHEN r = 1 THEN ' mes' ELSE ' meses' END END AS edad_texto
FROM (SELECT *, CASE WHEN m = floor(m) THEN floor(m / 12)::BIGINT END AS y,
             CASE WHEN m = floor(m) THEN (m::BIGINT % 12 + 12) % 12 END AS r
      FROM (SELECT {q.nkey('caseid')} AS CASEID, {q.nkey('hwidx')} AS NINIO_IDX, {_MONTHS} AS m
            FROM child_anthro))
"""

NAMESPACE_MODULE_SQL = ("SELECT caseid AS CASEID, midx AS NINIO_IDX, m19 AS REC41_M19, m18 AS REC41_M18, "
                        "b4 AS REC41_B4, m4 AS REC41_M4, m14 AS REC41_M14 FROM birth_history")

CLEAN_MODULE_SQL = (
    "SELECT * EXCLUDE (_rn, _pos) FROM (SELECT *, row_number() OVER (PARTITION BY CASEID, NINIO_IDX "
    "ORDER BY _pos) AS _rn FROM (SELECT "
    f"{q.nkey('caseid')} AS CASEID, {q.nkey('hwidx')} AS NINIO_IDX, "
    + ", ".join(f"{q.blank(c)} AS C44_{c.upper()}" for c in ["hw1", "hw2", "hw3", "hw70", "hw71", "hw72"])
    + f", _pos FROM {q.ordered('child_anthro')})) WHERE _rn = 1")

FIRST_ROW_PER_KEY_SQL = (
    "SELECT * EXCLUDE (_rn, _pos) FROM (SELECT *, row_number() OVER (PARTITION BY hhid ORDER BY _pos) AS _rn "
    f"FROM (SELECT {q.nkey(q.blank('hhid'))} AS hhid, "
    + ", ".join(f"{q.blank(c)} AS {c}" for c in ["ha0", "id1", "ha1", "ha2", "ha3", "ha40", "ha56"])
    + f", _pos FROM {q.ordered('member_anthro')})) WHERE _rn = 1")

CHILD_KEY_SQL = f"""
SELECT c.CASEID, c.NINIO_IDX, w.HHID,
  CASE WHEN h <> '' AND lower(h) <> 'nan' AND l IS NOT NULL AND l <> '' AND lower(l) <> 'nan'
            AND i IS NOT NULL AND i <> '' AND lower(i) <> 'nan'
       THEN h || '-' || l || '-' || i END AS LLAVE_NINIO
FROM (SELECT {q.nkey('caseid')} AS CASEID, {q.nkey('hwidx')} AS NINIO_IDX, {q.strip('hwidx')} AS i,
             string_split({q.nkey('caseid')}, ' ')[-1] AS l FROM child_anthro) c
LEFT JOIN (SELECT *, regexp_replace(HHID, '{q.WS}+', '', 'g') AS h FROM {FIRST_WOMEN}) w
  ON c.CASEID = w.CASEID
"""
