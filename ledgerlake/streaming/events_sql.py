"""Reference SQL (DuckDB dialect) for decoding purchase messages."""

_INT = ("idcompra", "idPuntoVenta", "nitProv", "numfact")
_TEXT = ("razonSocialProv", "fechaProv")
_NUM = ("totalFact", "importeNeto", "creditoFiscal")
_FIELDS = ["idcompra", "idPuntoVenta", "nitProv", "razonSocialProv", "numfact", "fechaProv",
           "totalFact", "importeNeto", "creditoFiscal"]


def _field(f: str) -> str:
    t = f"json_type(j, '$.{f}')"
    if f in _INT:
        value = f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.{f}') AS BIGINT) END"
    elif f in _TEXT:
        value = f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(j, '$.{f}') END"
    else:
        value = (f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                 f"THEN CAST(json_extract(j, '$.{f}') AS DOUBLE) END")
    return f"CASE WHEN ok THEN {value} END AS {f}"


def _wrong_type(f: str) -> str:
    t = f"json_type(j, '$.{f}')"
    allowed = {"i": "'BIGINT', 'UBIGINT', 'NULL'", "t": "'VARCHAR', 'NULL'",
               "n": "'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'"}
    kind = "i" if f in _INT else "t" if f in _TEXT else "n"
    return f"coalesce({t} NOT IN ({allowed[kind]}), false)"


_PARSED = """(SELECT *, CASE WHEN ok THEN txt END AS j FROM (
   SELECT *, coalesce(json_type(valid) = 'OBJECT'
                      AND regexp_full_match(txt, '\\s*\\{[\\s\\S]*\\}\\s*'), false) AS ok
   FROM (SELECT *, CASE WHEN json_valid(txt) THEN txt END AS valid
         FROM (SELECT *, decode(value) AS txt FROM compra_eventos))))"""

DECODE_PURCHASE_EVENTS_SQL = (
    "SELECT " + ", ".join(_field(f) for f in _FIELDS) + f" FROM {_PARSED}")

PURCHASE_EVENTS_QUARANTINE_SQL = (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", txt AS raw FROM " + _PARSED
    + " WHERE value IS NULL OR NOT ok OR " + " OR ".join(_wrong_type(f) for f in _FIELDS))

LATE_PURCHASE_EVENTS_SQL = f"""SELECT topic, "partition", "offset", idcompra, fecha_factura,
  "timestamp" AS arrival, CAST(date_diff('day', fecha_factura, CAST("timestamp" AS DATE)) AS INTEGER) AS lag_days
FROM (SELECT topic, "partition", "offset", "timestamp", {_field('idcompra')},
             CAST(try_strptime(CASE WHEN ok AND json_type(j, '$.fechaProv') = 'VARCHAR'
                                    THEN json_extract_string(j, '$.fechaProv') END, '%Y-%m-%d')
                  AS DATE) AS fecha_factura
      FROM {_PARSED})
WHERE date_diff('day', fecha_factura, CAST("timestamp" AS DATE)) > 30"""

PURCHASE_EVENTS_BY_HOUR_SQL = f"""SELECT date_trunc('hour', "timestamp") AS window_start,
  CAST(count(*) AS BIGINT) AS messages, CAST(count(idcompra) AS BIGINT) AS invoices,
  sum(coalesce(totalFact, 0.0)) AS total_fact
FROM (SELECT "timestamp", {_field('idcompra')}, {_field('totalFact')} FROM {_PARSED})
GROUP BY 1"""

STREAMED_PURCHASES_UPSERT_SQL = f"""WITH silver AS (
  SELECT idcompra, idPuntoVenta, nitProv, razonSocialProv, numfact, fechaProv,
         coalesce(CAST(totalFact AS DOUBLE), 0.0) AS totalFact,
         coalesce(CAST(importeNeto AS DOUBLE), 0.0) AS importeNeto,
         coalesce(CAST(creditoFiscal AS DOUBLE), 0.0) AS creditoFiscal
  FROM (SELECT *, row_number() OVER (PARTITION BY idcompra ORDER BY idPuntoVenta NULLS FIRST,
          nitProv NULLS FIRST, razonSocialProv NULLS FIRST, numfact NULLS FIRST,
          fechaProv NULLS FIRST, idcuenta NULLS FIRST, totalFact NULLS FIRST,
          totalIce NULLS FIRST, importexecto NULLS FIRST, importeNeto NULLS FIRST,
          creditoFiscal NULLS FIRST, descuentos NULLS FIRST) AS rn FROM compra) WHERE rn = 1
), decoded AS (
  SELECT "timestamp" AS ts, "partition" AS p, "offset" AS o, {", ".join(_field(f) for f in _FIELDS)}
  FROM {_PARSED}
), latest AS (
  SELECT idcompra, idPuntoVenta, nitProv, razonSocialProv, numfact,
         CAST(try_strptime(fechaProv, '%Y-%m-%d') AS DATE) AS fechaProv,
         coalesce(totalFact, 0.0) AS totalFact, coalesce(importeNeto, 0.0) AS importeNeto,
         coalesce(creditoFiscal, 0.0) AS creditoFiscal
  FROM (SELECT *, row_number() OVER (PARTITION BY idcompra ORDER BY ts DESC, p DESC, o DESC) AS rn
        FROM decoded WHERE idcompra IS NOT NULL) WHERE rn = 1
)
SELECT * FROM silver WHERE idcompra IS NULL OR idcompra NOT IN (SELECT idcompra FROM latest)
UNION ALL SELECT * FROM latest"""
