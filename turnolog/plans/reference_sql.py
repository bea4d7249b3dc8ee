"""Reference SQL (DuckDB dialect) stating what the core jobs return.

These statements restate the cleaning rules and the consolidation with
DuckDB's own functions (RE2 regexes, ``try_strptime``, list lambdas), sharing
no code with the Spark jobs, so the tests can compare the two. They run over
views named like the tables (``export_files``, ``layout_a_rows``, ...).
"""

from __future__ import annotations

# Whitespace as Python's str.isspace sees it, spelled out for RE2.
_WS = (r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _nt(x: str) -> str:
    return f"(CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END)"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _quantity(x: str) -> str:
    rest = f"regexp_replace(lower({x}), '[a-záéíóúñ/]|{_WS}', '', 'g')"
    ok = f"regexp_full_match({rest}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')"
    int_text = f"split_part({rest}, '.', 1)"
    val = f"TRY_CAST(CASE WHEN {int_text} IN ('', '+', '-') THEN '0' ELSE {int_text} END AS BIGINT)"
    return f"(CASE WHEN {_nt(x)} IS NULL THEN 0 WHEN {ok} THEN coalesce({val}, 0) ELSE 0 END)"


def _coerce(x: str) -> str:
    t = _strip(x)
    ok = f"regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    val = f"TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT)"
    plain_int = f"split_part({t}, '.', 1)"
    plain = (f"TRY_CAST(CASE WHEN {plain_int} IN ('', '+', '-') THEN '0' ELSE {plain_int} END AS BIGINT)")
    return (f"(CASE WHEN {_nt(x)} IS NULL THEN 0 WHEN {ok} THEN coalesce(CASE WHEN {t} ILIKE '%e%' "
            f"THEN {val} ELSE {plain} END, 0) ELSE 0 END)")


_FORMATS = {
    "%Y-%m-%d": "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
    "%d/%m/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "%m/%d/%Y": "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "%d-%m-%Y": "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}",
    "%Y/%m/%d": "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}",
    "%d.%m.%Y": "[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}",
}
_ORDER = ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d", "%d.%m.%Y")


def _date(x: str, preferred: str | None = None) -> str:
    t = _strip(x)
    whens = []
    for f in ([preferred] if preferred else []) + list(_ORDER):
        p = f"try_strptime({t}, '{f}')"
        whens.append(f"WHEN regexp_full_match({t}, '{_FORMATS[f]}') AND {p} IS NOT NULL "
                     f"AND year({p}) >= 1 THEN strftime({p}, '%Y-%m-%d')")
    return f"(CASE WHEN {x} IS NULL THEN NULL {' '.join(whens)} ELSE {t} END)"


def _product(x: str) -> str:
    s = f"replace({_strip(x)}, '\"', '')"
    runs = f"regexp_extract_all({s}, '(\\p{{L}}+|\\P{{L}}+)', 1)"
    titled = (f"array_to_string(list_transform({runs}, lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
              f"THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')")
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE "
            f"replace(replace({titled}, ' De ', ' de '), ' Del ', ' del ') END)")


def _machine(x: str) -> str:
    s = _strip(x)
    s = f"regexp_replace({s}, '([^\\p{{Nd}}]){_WS}+(\\p{{Nd}})', '\\1-\\2', 'g')"
    s = f"regexp_replace({s}, '([\\p{{L}}\\p{{Nd}}\\p{{M}}_]){_WS}+([A-Z])$', '\\1-\\2')"
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE {s} END)"


def _loadable(layout: str, delim: str, required: tuple[str, ...]) -> str:
    names = f"list_transform(string_split(header, '{delim}'), lambda n: upper({_strip('n')}))"
    checks = " AND ".join(f"list_contains({names}, '{r.upper()}')" for r in required)
    return (f"SELECT file_id, source_label FROM export_files WHERE layout = '{layout}' "
            f"AND arrived_at IS NOT NULL AND coalesce(byte_size, 0) > 0 AND header IS NOT NULL AND {checks}")


_REQ_A = ("Fecha", "Producto", "Cantidad", "Maquina", "Operador")
_REQ_B = ("Dia de Produccion", "Item", "Qty", "Machine_ID", "Responsable")
_REQ_C = ("FECHA", "PRODUCTO", "CANT_APROBADA", "CANT_RECHAZADA", "MAQUINA", "OPERADOR")


def _c_fields() -> str:
    fields = "regexp_extract_all(l.line, '(\"(?:[^\"]|\"\")*\"|[^,]*)(?:,|$)', 1)"
    names = "list_transform(string_split(f.header, ','), lambda n: upper(" + _strip("n") + "))"
    pick = []
    for n in _REQ_C:
        raw = f"CASE WHEN list_position({names}, '{n}') IS NULL THEN NULL ELSE {fields}[list_position({names}, '{n}')] END"
        unq = (f"CASE WHEN regexp_full_match(({raw}), '\"(.|\\n)*\"') THEN replace(({raw})[2:-2], '\"\"', '\"') "
               f"ELSE ({raw}) END")
        pick.append(f"{_nt('(' + unq + ')')} AS {n.lower()}")
    return ", ".join(pick)


CONFORMED_SQL = f"""
WITH fa AS ({_loadable('A', ',', _REQ_A)}),
fb AS ({_loadable('B', ';', _REQ_B)}),
fc AS (SELECT e.file_id, e.source_label, e.header FROM export_files e
       WHERE e.file_id IN (SELECT file_id FROM ({_loadable('C', ',', _REQ_C)}))),
c_rec AS (
  SELECT l.file_id, l.line_no, f.source_label, {_c_fields()}
  FROM layout_c_lines l JOIN fc f USING (file_id) WHERE l.line_no > 4 AND l.line <> ''),
conformed AS (
  SELECT 'A' AS layout, r.file_id, r.line_no, {_date(_nt('r.fecha'))} AS Fecha,
         {_product(_nt('r.producto'))} AS Producto, {_quantity('r.cantidad')} AS Cantidad,
         {_machine(_nt('r.maquina'))} AS Maquina, {_nt('r.operador')} AS Operador, f.source_label AS Origen
  FROM layout_a_rows r JOIN fa f USING (file_id)
  UNION ALL
  SELECT 'B', r.file_id, r.line_no, {_date(_nt('r.dia_de_produccion'), '%d/%m/%Y')},
         {_product(_nt('r.item'))}, {_quantity('r.qty')}, {_machine(_nt('r.machine_id'))},
         {_nt('r.responsable')}, f.source_label
  FROM layout_b_rows r JOIN fb f USING (file_id)
  UNION ALL
  SELECT 'C', file_id, line_no, {_date('fecha')}, {_product('producto')},
         {_coerce('cant_aprobada')} - {_coerce('cant_rechazada')}, {_machine('maquina')}, operador,
         source_label
  FROM c_rec),
master AS (SELECT DISTINCT Fecha, Producto, Cantidad, Maquina, Operador, Origen FROM conformed)
"""

MASTER_CONSOLIDATION_SQL = CONFORMED_SQL + "SELECT * FROM master"

UNION_SOURCES_SQL = CONFORMED_SQL + "SELECT Fecha, Producto, Cantidad, Maquina, Operador, Origen FROM conformed"

CONFORM_LAYOUT_A_SQL = CONFORMED_SQL + (
    "SELECT file_id, line_no, Fecha, Producto, Cantidad, Maquina, Operador, Origen FROM conformed "
    "WHERE layout = 'A'")
CONFORM_LAYOUT_B_SQL = CONFORM_LAYOUT_A_SQL.replace("layout = 'A'", "layout = 'B'")
CONFORM_LAYOUT_C_SQL = CONFORM_LAYOUT_A_SQL.replace("layout = 'A'", "layout = 'C'")

COUNT_DUPLICATES_SQL = CONFORMED_SQL + (
    "SELECT CAST((SELECT count(*) FROM conformed) - (SELECT count(*) FROM master) AS BIGINT) AS duplicados")

MACHINE_PRODUCTION_REPORT_SQL = CONFORMED_SQL + """,
t AS (SELECT Maquina, CAST(sum(Cantidad) AS BIGINT) AS Total_Piezas, count(*) AS Registros
      FROM master WHERE Maquina IS NOT NULL GROUP BY Maquina)
SELECT Maquina, Total_Piezas, Registros, Total_Piezas / Registros AS Promedio,
       100.0 * Total_Piezas / nullif(sum(Total_Piezas) OVER (), 0) AS Porcentaje,
       CAST(trunc(30.0 * Total_Piezas / nullif(max(Total_Piezas) OVER (), 0)) AS INTEGER) AS Escala,
       CAST(row_number() OVER (ORDER BY Total_Piezas DESC, Maquina) AS INTEGER) AS Posicion
FROM t"""

OPERATOR_RANKING_SQL = CONFORMED_SQL + """,
t AS (SELECT Operador, CAST(sum(Cantidad) AS BIGINT) AS Total_Piezas, count(*) AS Registros
      FROM master WHERE Operador IS NOT NULL GROUP BY Operador)
SELECT Operador, Total_Piezas, Registros, Total_Piezas / Registros AS Promedio,
       CAST(row_number() OVER (ORDER BY Total_Piezas DESC, Operador) AS INTEGER) AS Posicion,
       row_number() OVER (ORDER BY Total_Piezas DESC, Operador) <= 3 AS Podio
FROM t"""

MASTER_PROFILE_SQL = CONFORMED_SQL + """
SELECT count(*) AS Filas, ['Fecha','Producto','Cantidad','Maquina','Operador','Origen'] AS Columnas,
       min(Fecha) AS Fecha_Min, max(Fecha) AS Fecha_Max, count(DISTINCT Producto) AS Productos,
       count(DISTINCT Maquina) AS Maquinas, count(DISTINCT Operador) AS Operadores,
       CAST(sum(Cantidad) AS BIGINT) AS Cantidad_Total, sum(Cantidad) / count(*) AS Cantidad_Promedio
FROM master HAVING count(*) > 0"""

TOP_OPERATOR_BY_SOURCE_SQL = CONFORMED_SQL + """,
t AS (SELECT Operador FROM master WHERE Operador IS NOT NULL GROUP BY Operador
      ORDER BY sum(Cantidad) DESC, Operador LIMIT 1),
per AS (SELECT Origen, Operador, CAST(sum(Cantidad) AS BIGINT) AS Piezas, count(*) AS Registros
        FROM master WHERE Operador = (SELECT Operador FROM t) GROUP BY Origen, Operador),
months AS (SELECT * FROM (VALUES ('Enero',1),('Febrero',2),('Marzo',3),('Abril',4),('Mayo',5),('Junio',6),
           ('Julio',7),('Agosto',8),('Septiembre',9),('Octubre',10),('Noviembre',11),('Diciembre',12)) m(name, n)),
lab AS (SELECT per.*, CAST(regexp_extract(Origen, '^([A-Za-z]+) ([0-9]{4})$', 2) AS INTEGER) * 12 + m.n AS k
        FROM per JOIN months m ON regexp_extract(Origen, '^([A-Za-z]+) ([0-9]{4})$', 1) = m.name)
SELECT Origen, Operador, Piezas, Registros, CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS Orden FROM lab"""

SOURCE_FILE_AUDIT_SQL = """
WITH req AS (SELECT * FROM (VALUES
  ('A', ',', ['Fecha','Producto','Cantidad','Maquina','Operador']),
  ('B', ';', ['Dia de Produccion','Item','Qty','Machine_ID','Responsable']),
  ('C', ',', ['FECHA','PRODUCTO','CANT_APROBADA','CANT_RECHAZADA','MAQUINA','OPERADOR'])) r(layout, delim, names)),
h AS (SELECT e.*, r.names AS req,
        CASE WHEN e.header IS NULL THEN []::VARCHAR[]
             ELSE list_transform(string_split(e.header, r.delim), lambda n: """ + _strip("n") + """) END AS hn
      FROM export_files e JOIN req r USING (layout)),
cnt AS (SELECT file_id, count(*) AS n FROM (
          SELECT file_id FROM layout_a_rows UNION ALL SELECT file_id FROM layout_b_rows
          UNION ALL SELECT file_id FROM layout_c_lines WHERE line_no > 4 AND line <> '') GROUP BY file_id),
cls AS (SELECT h.*,
          list_filter(req, lambda x: NOT list_contains(list_transform(hn, lambda y: upper(y)), upper(x))) AS falt,
          list_filter(hn, lambda x: NOT list_contains(list_transform(req, lambda y: upper(y)), upper(x))) AS extr
        FROM h)
SELECT file_id, file_name, layout, source_label,
  CASE WHEN arrived_at IS NULL THEN 'missing' WHEN coalesce(byte_size, 0) <= 0 THEN 'empty'
       WHEN len(falt) > 0 THEN 'missing_column' ELSE 'loaded' END AS estado,
  CASE WHEN arrived_at IS NULL OR coalesce(byte_size, 0) <= 0 THEN NULL ELSE falt END AS faltantes,
  CASE WHEN arrived_at IS NULL OR coalesce(byte_size, 0) <= 0 THEN NULL ELSE extr END AS extras,
  CAST(coalesce(cnt.n, 0) AS BIGINT) AS filas
FROM cls LEFT JOIN cnt USING (file_id)"""

REFERENCE_SQL = {
    "source_file_audit": SOURCE_FILE_AUDIT_SQL,
    "conform_layout_a": CONFORM_LAYOUT_A_SQL,
    "conform_layout_b": CONFORM_LAYOUT_B_SQL,
    "conform_layout_c": CONFORM_LAYOUT_C_SQL,
    "union_sources": UNION_SOURCES_SQL,
    "count_duplicates": COUNT_DUPLICATES_SQL,
    "master_consolidation": MASTER_CONSOLIDATION_SQL,
    "master_profile": MASTER_PROFILE_SQL,
    "machine_production_report": MACHINE_PRODUCTION_REPORT_SQL,
    "operator_ranking": OPERATOR_RANKING_SQL,
    "top_operator_by_source": TOP_OPERATOR_BY_SOURCE_SQL,
}

_MASTER_QUERIES = {
    "production_by_source": """
SELECT Origen, CAST(sum(Cantidad) AS BIGINT) AS Piezas, count(*) AS Registros, sum(Cantidad) / count(*) AS Promedio
FROM master GROUP BY Origen""",
    "production_by_product": """
SELECT Producto, CAST(sum(Cantidad) AS BIGINT) AS Total_Piezas, count(*) AS Registros,
       sum(Cantidad) / count(*) AS Promedio, count(DISTINCT Maquina) AS Maquinas
FROM master WHERE Producto IS NOT NULL GROUP BY Producto""",
    "machine_grand_total": """
SELECT CAST(coalesce(sum(Cantidad), 0) AS BIGINT) AS Total_General FROM master WHERE Maquina IS NOT NULL""",
    "top_operator": """
SELECT Operador, CAST(sum(Cantidad) AS BIGINT) AS Total_Piezas, count(*) AS Registros,
       sum(Cantidad) / count(*) AS Promedio
FROM master WHERE Operador IS NOT NULL GROUP BY Operador ORDER BY Total_Piezas DESC, Operador LIMIT 1""",
    "top_operator_best_machine": """
SELECT Operador, Maquina, CAST(sum(Cantidad) AS BIGINT) AS Piezas FROM master
WHERE Maquina IS NOT NULL AND Operador = (SELECT Operador FROM master WHERE Operador IS NOT NULL
  GROUP BY Operador ORDER BY sum(Cantidad) DESC, Operador LIMIT 1)
GROUP BY Operador, Maquina ORDER BY Piezas DESC, Maquina LIMIT 1""",
    "master_preview": """
SELECT CAST(row_number() OVER (ORDER BY Fecha NULLS LAST, Producto NULLS LAST, Cantidad NULLS LAST,
       Maquina NULLS LAST, Operador NULLS LAST, Origen NULLS LAST) AS INTEGER) AS Posicion, *
FROM master ORDER BY Posicion LIMIT 10""",
    "daily_production": """
SELECT Fecha, CAST(sum(Cantidad) AS BIGINT) AS Piezas, count(*) AS Registros,
       count(DISTINCT Maquina) AS Maquinas, count(DISTINCT Operador) AS Operadores
FROM master WHERE regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY Fecha""",
    "machine_by_source": """
SELECT Maquina, Origen, Piezas, Registros,
       100.0 * Piezas / nullif(sum(Piezas) OVER (PARTITION BY Origen), 0) AS Porcentaje,
       CAST(row_number() OVER (PARTITION BY Origen ORDER BY Piezas DESC, Maquina) AS INTEGER) AS Posicion
FROM (SELECT Maquina, Origen, CAST(sum(Cantidad) AS BIGINT) AS Piezas, count(*) AS Registros
      FROM master WHERE Maquina IS NOT NULL GROUP BY Maquina, Origen)""",
    "operator_by_machine": """
SELECT Operador, Maquina, CAST(sum(Cantidad) AS BIGINT) AS Piezas, count(*) AS Registros
FROM master WHERE Operador IS NOT NULL AND Maquina IS NOT NULL GROUP BY Operador, Maquina""",
    "top_operators_per_machine": """
SELECT Maquina, Posicion, Operador, Piezas FROM (
  SELECT Maquina, Operador, Piezas,
         CAST(row_number() OVER (PARTITION BY Maquina ORDER BY Piezas DESC, Operador) AS INTEGER) AS Posicion
  FROM (SELECT Operador, Maquina, CAST(sum(Cantidad) AS BIGINT) AS Piezas FROM master
        WHERE Operador IS NOT NULL AND Maquina IS NOT NULL GROUP BY Operador, Maquina))
WHERE Posicion <= 3""",
    "cumulative_production_by_machine": """
SELECT Maquina, Fecha, Piezas_Dia,
       CAST(sum(Piezas_Dia) OVER (PARTITION BY Maquina ORDER BY Fecha ROWS UNBOUNDED PRECEDING) AS BIGINT) AS Acumulado
FROM (SELECT Maquina, Fecha, CAST(sum(Cantidad) AS BIGINT) AS Piezas_Dia FROM master
      WHERE Maquina IS NOT NULL AND regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY Maquina, Fecha)""",
    "operator_by_source": """
SELECT Operador, Origen, CAST(sum(Cantidad) AS BIGINT) AS Piezas, count(*) AS Registros,
       sum(Cantidad) / count(*) AS Promedio
FROM master WHERE Operador IS NOT NULL GROUP BY Operador, Origen""",
    "cross_source_repeats": """
SELECT Fecha, Producto, Cantidad, Maquina, Operador, list_sort(list(Origen)) AS origenes, count(*) AS n
FROM master GROUP BY Fecha, Producto, Cantidad, Maquina, Operador HAVING count(*) >= 2""",
    "machine_name_conflicts": """
SELECT clave, list_sort(list(Maquina)) AS nombres, CAST(sum(n) AS BIGINT) AS filas FROM (
  SELECT Maquina, upper(regexp_replace(Maquina, '-|""" + _WS + """', '', 'g')) AS clave, count(*) AS n
  FROM master WHERE Maquina IS NOT NULL GROUP BY Maquina)
GROUP BY clave HAVING count(*) >= 2""",
    "operator_name_conflicts": """
SELECT clave, list_sort(list(Operador)) AS nombres, CAST(sum(n) AS BIGINT) AS filas, CAST(sum(p) AS BIGINT) AS piezas
FROM (SELECT Operador, upper(regexp_replace(""" + _strip("Operador") + """, '""" + _WS + """+', ' ', 'g')) AS clave,
             count(*) AS n, sum(Cantidad) AS p
      FROM master WHERE Operador IS NOT NULL GROUP BY Operador)
GROUP BY clave HAVING count(*) >= 2""",
    "duplicate_records": """
SELECT Fecha, Producto, Cantidad, Maquina, Operador, Origen, count(*) AS copias FROM conformed
GROUP BY ALL HAVING count(*) >= 2""",
    "unparsed_dates": """
SELECT Fecha, count(*) AS filas, count(DISTINCT file_id) AS archivos FROM conformed
WHERE Fecha IS NOT NULL AND NOT regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') GROUP BY Fecha""",
    "file_dirt_summary": """
SELECT e.file_id, e.layout, count(c.file_id) AS filas,
  count(*) FILTER (WHERE c.file_id IS NOT NULL AND (c.Fecha IS NULL OR NOT regexp_full_match(c.Fecha,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}'))) AS fecha_invalida,
  count(*) FILTER (WHERE c.Cantidad = 0) AS cantidad_cero,
  count(*) FILTER (WHERE c.file_id IS NOT NULL AND c.Producto IS NULL) AS producto_nulo,
  count(*) FILTER (WHERE c.file_id IS NOT NULL AND c.Maquina IS NULL) AS maquina_nula,
  count(*) FILTER (WHERE c.file_id IS NOT NULL AND c.Operador IS NULL) AS operador_nulo
FROM (SELECT file_id, layout FROM export_files WHERE file_id IN (SELECT file_id FROM fa UNION ALL
      SELECT file_id FROM fb UNION ALL SELECT file_id FROM fc)) e
LEFT JOIN conformed c USING (file_id) GROUP BY e.file_id, e.layout""",
    "count_null_quantity": """
SELECT f.file_id, count(r.file_id) FILTER (WHERE r.cantidad IS NULL OR r.cantidad IN (""" + _TOKENS + """)) AS nulos
FROM fa f LEFT JOIN layout_a_rows r USING (file_id) GROUP BY f.file_id""",
    "count_text_quantity": """
SELECT f.file_id, count(r.file_id) FILTER (WHERE r.qty NOT IN (""" + _TOKENS + """)
       AND regexp_matches(r.qty, '[a-zA-Z]')) AS con_texto
FROM fb f LEFT JOIN layout_b_rows r USING (file_id) GROUP BY f.file_id""",
    "total_rejected": """
SELECT f.file_id, CAST(coalesce(sum(""" + _coerce("c.cant_rechazada") + """), 0) AS BIGINT) AS rechazadas
FROM fc f LEFT JOIN c_rec c USING (file_id) GROUP BY f.file_id""",
    "negative_net_rows": """
SELECT file_id, line_no, a AS aprobada, r AS rechazada, a - r AS neta FROM (
  SELECT file_id, line_no, """ + _coerce("cant_aprobada") + """ AS a, """ + _coerce("cant_rechazada") + """ AS r
  FROM c_rec) WHERE a - r < 0""",
    "strict_master": """
SELECT DISTINCT CASE WHEN regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(Fecha, '%Y-%m-%d')::DATE END AS Fecha, Producto, Cantidad, Maquina, Operador, Origen
FROM conformed""",
    "row_count_reconciliation": """
, lab AS (SELECT source_label AS Origen, file_id FROM fa UNION ALL SELECT source_label, file_id FROM fb
          UNION ALL SELECT source_label, file_id FROM fc),
per AS (SELECT l.Origen,
  (SELECT count(*) FROM layout_a_rows r WHERE r.file_id IN (SELECT file_id FROM lab x WHERE x.Origen = l.Origen))
  + (SELECT count(*) FROM layout_b_rows r WHERE r.file_id IN (SELECT file_id FROM lab x WHERE x.Origen = l.Origen))
  + (SELECT count(*) FROM c_rec r WHERE r.file_id IN (SELECT file_id FROM lab x WHERE x.Origen = l.Origen)) AS Leidas,
  (SELECT count(*) FROM conformed c WHERE c.Origen = l.Origen) AS Limpias
  FROM (SELECT DISTINCT Origen FROM lab) l)
SELECT Origen, CAST(Leidas AS BIGINT) AS Leidas, CAST(Limpias AS BIGINT) AS Limpias,
       CAST(Limpias - Leidas AS BIGINT) AS Diferencia, CASE WHEN Limpias = Leidas THEN 'OK' ELSE 'DESCUADRE' END AS Estado
FROM per
UNION ALL
SELECT 'TOTAL', CAST(sum(Leidas) AS BIGINT), CAST(sum(Limpias) AS BIGINT), CAST(sum(Limpias) - sum(Leidas) AS BIGINT),
       CASE WHEN sum(Limpias) = sum(Leidas) THEN 'OK' ELSE 'DESCUADRE' END FROM per""",
    "master_vs_prior_diff": """
, prior AS (SELECT fecha AS Fecha, producto AS Producto, cantidad AS Cantidad, maquina AS Maquina,
                   operador AS Operador, origen AS Origen FROM master_prior),
shared AS (SELECT Origen FROM master INTERSECT SELECT Origen FROM prior),
n AS (SELECT * FROM master WHERE Origen IN (SELECT Origen FROM shared)),
p AS (SELECT * FROM prior WHERE Origen IN (SELECT Origen FROM shared))
(SELECT *, 'nuevo' AS lado FROM (SELECT * FROM n EXCEPT SELECT * FROM p))
UNION ALL (SELECT *, 'anterior' FROM (SELECT * FROM p EXCEPT SELECT * FROM n))""",
    "append_new_records": """
SELECT * FROM master EXCEPT SELECT fecha, producto, cantidad, maquina, operador, origen FROM master_prior""",
    "master_upsert_by_source": """
SELECT * FROM master UNION
SELECT fecha, producto, cantidad, maquina, operador, origen FROM master_prior
WHERE origen NOT IN (SELECT DISTINCT Origen FROM master)""",
}

for _name, _body in _MASTER_QUERIES.items():
    REFERENCE_SQL[_name] = CONFORMED_SQL + _body

_RAW_AB = """
raw_ab AS (SELECT 'A' AS layout, file_id, line_no, {a} AS raw FROM layout_a_rows
           UNION ALL SELECT 'B', file_id, line_no, {b} FROM layout_b_rows)
"""

_PREAMBLE_SCAN = """
WITH h AS (SELECT file_id, line AS header FROM layout_c_lines WHERE line_no = 4),
c_rec AS (
  SELECT l.file_id, l.line_no, """ + _c_fields() + """
  FROM layout_c_lines l JOIN h f USING (file_id) WHERE l.line_no > 4 AND l.line <> '')
"""

REFERENCE_SQL.update({
    "clean_quantity": "WITH " + _RAW_AB.format(a="cantidad", b="qty")
    + f"SELECT layout, file_id, line_no, raw, {_quantity('raw')} AS cantidad FROM raw_ab",
    "normalize_product": "WITH " + _RAW_AB.format(a="producto", b="item")
    + f"SELECT layout, file_id, line_no, raw, {_product('raw')} AS producto FROM raw_ab",
    "normalize_machine": "WITH " + _RAW_AB.format(a="maquina", b="machine_id")
    + f"SELECT layout, file_id, line_no, raw, {_machine('raw')} AS maquina FROM raw_ab",
    "normalize_date": "WITH " + _RAW_AB.format(a="fecha", b="dia_de_produccion")
    + f"SELECT layout, file_id, line_no, raw, CASE WHEN layout = 'B' THEN {_date('raw', '%d/%m/%Y')} "
      f"ELSE {_date('raw')} END AS fecha FROM raw_ab",
    "csv_scan_skip_preamble": _PREAMBLE_SCAN
    + "SELECT file_id, line_no, fecha, producto, cant_aprobada, cant_rechazada, maquina, operador FROM c_rec",
    "coerce_integer": _PREAMBLE_SCAN
    + f"SELECT file_id, line_no, {_coerce('cant_aprobada')} AS aprobada, {_coerce('cant_rechazada')} AS rechazada, "
      f"{_coerce('cant_aprobada')} - {_coerce('cant_rechazada')} AS neta FROM c_rec",
    "spec_driven_conform": CONFORMED_SQL
    + "SELECT layout, file_id, line_no, Fecha, Producto, Cantidad, Maquina, Operador, Origen FROM conformed",
    "streaming_file_ingest": MASTER_CONSOLIDATION_SQL,
    "streaming_machine_totals": CONFORMED_SQL + """
SELECT Maquina, CAST(sum(Cantidad) AS BIGINT) AS Total_Piezas, count(*) AS Registros
FROM master WHERE Maquina IS NOT NULL GROUP BY Maquina""",
    "source_period_mismatch": CONFORMED_SQL + """,
months AS (SELECT * FROM (VALUES ('Enero',1),('Febrero',2),('Marzo',3),('Abril',4),('Mayo',5),('Junio',6),
           ('Julio',7),('Agosto',8),('Septiembre',9),('Octubre',10),('Noviembre',11),('Diciembre',12)) m(name, n)),
lab AS (SELECT m.*, printf('%04d-%02d', CAST(regexp_extract(m.Origen, '^([A-Za-z]+) ([0-9]{4})$', 2) AS INTEGER),
               mo.n) AS ym
        FROM master m JOIN months mo ON regexp_extract(m.Origen, '^([A-Za-z]+) ([0-9]{4})$', 1) = mo.name
        WHERE regexp_full_match(m.Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT Origen, count(*) AS filas, count(*) FILTER (WHERE Fecha < ym || '-01') AS anteriores,
       min(Fecha) AS fecha_min, max(Fecha) AS fecha_max
FROM lab WHERE substr(Fecha, 1, 7) <> ym GROUP BY Origen""",
    "late_file_detection": """
WITH months AS (SELECT * FROM (VALUES ('Enero',1),('Febrero',2),('Marzo',3),('Abril',4),('Mayo',5),('Junio',6),
           ('Julio',7),('Agosto',8),('Septiembre',9),('Octubre',10),('Noviembre',11),('Diciembre',12)) m(name, n)),
e AS (SELECT f.file_id, f.source_label, f.arrived_at,
             make_timestamp(CAST(regexp_extract(f.source_label, '^([A-Za-z]+) ([0-9]{4})$', 2) AS BIGINT), mo.n, 1,
                            0, 0, 0) + INTERVAL 1 MONTH AS period_end
      FROM export_files f JOIN months mo ON regexp_extract(f.source_label, '^([A-Za-z]+) ([0-9]{4})$', 1) = mo.name
      WHERE f.arrived_at IS NOT NULL)
SELECT file_id, source_label, arrived_at,
       CAST(floor(epoch(arrived_at - period_end) / 86400) AS INTEGER) AS dias_tarde
FROM e WHERE epoch(arrived_at - period_end) > 30 * 86400""",
    "ambiguous_dates": """
WITH f AS (""" + _loadable("A", ",", _REQ_A) + " UNION ALL " + _loadable("B", ";", _REQ_B) + """),
raw AS (SELECT file_id, fecha AS raw FROM layout_a_rows UNION ALL SELECT file_id, dia_de_produccion FROM layout_b_rows),
t AS (SELECT file_id, raw, """ + _strip("raw") + """ AS s FROM raw WHERE file_id IN (SELECT file_id FROM f)),
p AS (SELECT file_id, raw, try_strptime(s, '%d/%m/%Y') AS dm, try_strptime(s, '%m/%d/%Y') AS md FROM t
      WHERE regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))
SELECT file_id, count(*) AS ambiguas, count(DISTINCT raw) AS distintas FROM p
WHERE dm IS NOT NULL AND md IS NOT NULL AND dm <> md GROUP BY file_id""",
    "incremental_master_load": CONFORMED_SQL + """
SELECT fecha AS Fecha, producto AS Producto, cantidad AS Cantidad, maquina AS Maquina, operador AS Operador,
       origen AS Origen FROM master_prior
UNION
SELECT c.Fecha, c.Producto, c.Cantidad, c.Maquina, c.Operador, c.Origen FROM conformed c
JOIN export_files e USING (file_id) WHERE e.arrived_at > TIMESTAMP '2025-10-01 00:00:00'""",
    "quarantine_bad_rows": CONFORMED_SQL + """,
raw_q AS (SELECT 'A' AS layout, file_id, line_no, cantidad AS q1, NULL AS q2 FROM layout_a_rows
          UNION ALL SELECT 'B', file_id, line_no, qty, NULL FROM layout_b_rows
          UNION ALL SELECT 'C', file_id, line_no, cant_aprobada, cant_rechazada FROM c_rec),
j AS (SELECT c.*, r.q1, r.q2 FROM conformed c JOIN (SELECT DISTINCT * FROM raw_q) r
      USING (layout, file_id, line_no)),
m AS (SELECT *, CASE
  WHEN Fecha IS NULL OR NOT regexp_full_match(Fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'fecha'
  WHEN layout IN ('A', 'B') AND """ + _nt("q1") + """ IS NOT NULL AND NOT regexp_full_match(
       regexp_replace(lower(q1), '[a-záéíóúñ/]|""" + _WS + """', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN 'cantidad'
  WHEN layout = 'C' AND ((q1 IS NOT NULL AND NOT regexp_full_match(""" + _strip("q1") + """,
       '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) OR (q2 IS NOT NULL AND NOT regexp_full_match(
       """ + _strip("q2") + """, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) THEN 'cantidad'
  END AS motivo FROM j)
SELECT layout, file_id, line_no, motivo, Fecha, Producto, Cantidad, Maquina, Operador, Origen FROM m
WHERE motivo IS NOT NULL""",
})

_REDELIVERED = """
redelivered AS (
  WITH content AS (
    SELECT file_id, list_sort(list(DISTINCT row)) AS rows FROM (
      SELECT file_id, [CAST(line_no AS VARCHAR), coalesce(fecha, '<null>'), coalesce(producto, '<null>'),
              coalesce(cantidad, '<null>'), coalesce(maquina, '<null>'), coalesce(operador, '<null>')]::VARCHAR[] AS row
      FROM layout_a_rows
      UNION ALL
      SELECT file_id, [CAST(line_no AS VARCHAR), coalesce(dia_de_produccion, '<null>'), coalesce(item, '<null>'),
              coalesce(qty, '<null>'), coalesce(machine_id, '<null>'), coalesce(responsable, '<null>')]::VARCHAR[]
      FROM layout_b_rows
      UNION ALL
      SELECT file_id, [CAST(line_no AS VARCHAR), line]::VARCHAR[] FROM layout_c_lines WHERE line_no > 4)
    GROUP BY file_id),
  keyed AS (SELECT e.file_id, e.layout, e.source_label, e.arrived_at, c.rows,
                   first_value(e.file_id) OVER (PARTITION BY e.layout, e.source_label, c.rows
                                                ORDER BY e.arrived_at, e.file_id) AS original_id
            FROM export_files e JOIN content c USING (file_id) WHERE e.arrived_at IS NOT NULL)
  SELECT file_id, original_id, arrived_at FROM keyed WHERE file_id <> original_id)
"""


def _rejection(key: str, expr: str) -> str:
    return CONFORMED_SQL + "," + _REDELIVERED + f"""
SELECT {key}, CAST(sum(a) AS BIGINT) AS Aprobadas, CAST(sum(r) AS BIGINT) AS Rechazadas, count(*) AS Registros,
       sum(r) / nullif(sum(a), 0) AS Tasa
FROM (SELECT {expr} AS {key}, {_coerce('cant_aprobada')} AS a, {_coerce('cant_rechazada')} AS r
      FROM c_rec WHERE file_id NOT IN (SELECT file_id FROM redelivered))
WHERE {key} IS NOT NULL GROUP BY {key}"""


def _csv_scan(layout: str, table: str, fields: tuple[str, ...], loadable: str) -> str:
    cols = ", ".join(f"{_nt('r.' + f)} AS {c}" for f, c in zip(
        fields, ("Fecha", "Producto", "Cantidad", "Maquina", "Operador")))
    return (f"WITH f AS ({loadable}) SELECT e.file_name, {cols} FROM {table} r "
            f"JOIN f USING (file_id) JOIN export_files e USING (file_id)")


REFERENCE_SQL.update({
    "heavy_hitter_operators": CONFORMED_SQL + """
SELECT Operador, CAST(count(*) AS DOUBLE) AS filas_estimadas FROM master WHERE Operador IS NOT NULL
GROUP BY Operador HAVING count(*) >= 0.01 * (SELECT count(*) FROM master)""",
    "redelivered_files": "WITH " + _REDELIVERED + "SELECT * FROM redelivered",
    "rejection_rate_by_machine": _rejection("Maquina", _machine("maquina")),
    "rejection_rate_by_product": _rejection("Producto", _product("producto")),
    "source_coverage_by_label": "WITH " + _REDELIVERED + ", audit AS (" + SOURCE_FILE_AUDIT_SQL.strip() + """)
SELECT a.source_label, count(*) AS esperados,
       count(*) FILTER (WHERE estado = 'loaded') AS cargados, count(*) FILTER (WHERE estado = 'missing') AS faltantes,
       count(*) FILTER (WHERE estado = 'empty') AS vacios,
       count(*) FILTER (WHERE estado = 'missing_column') AS sin_columna,
       count(*) FILTER (WHERE a.file_id IN (SELECT file_id FROM redelivered)) AS reenvios,
       CAST(coalesce(sum(filas) FILTER (WHERE estado = 'loaded'), 0) AS BIGINT) AS filas,
       max(e.arrived_at) AS ultima_llegada
FROM audit a JOIN export_files e USING (file_id) GROUP BY a.source_label""",
})

REFERENCE_SQL.update({
    "top_operator_rows": CONFORMED_SQL + """
SELECT * FROM master WHERE Operador = (SELECT Operador FROM master WHERE Operador IS NOT NULL
  GROUP BY Operador ORDER BY sum(Cantidad) DESC, Operador LIMIT 1)""",
    "master_by_date": CONFORMED_SQL + """
SELECT row_number() OVER (ORDER BY Fecha NULLS LAST, Producto NULLS LAST, Cantidad NULLS LAST,
       Maquina NULLS LAST, Operador NULLS LAST, Origen NULLS LAST) AS Posicion, * FROM master""",
})

REFERENCE_SQL.update({
    "product_name_conflicts": CONFORMED_SQL + """
SELECT clave, list_sort(list(Producto)) AS nombres, CAST(sum(n) AS BIGINT) AS filas
FROM (SELECT Producto, upper(regexp_replace(""" + _strip("Producto") + """, '""" + _WS + """+', ' ', 'g')) AS clave,
             count(*) AS n
      FROM master WHERE Producto IS NOT NULL GROUP BY Producto)
GROUP BY clave HAVING count(*) >= 2""",
    "master_csv_export": CONFORMED_SQL + """
SELECT nullif(Fecha, '') AS Fecha, nullif(Producto, '') AS Producto, Cantidad, nullif(Maquina, '') AS Maquina,
       nullif(Operador, '') AS Operador, nullif(Origen, '') AS Origen FROM master""",
})
