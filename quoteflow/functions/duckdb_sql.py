"""Building blocks of the DuckDB SQL that tests the jobs.

Each job that can be stated in SQL keeps a DuckDB query beside its code
(a ``*_SQL`` constant over views named after the landed tables).  The
tests run that query in DuckDB and compare it with the Spark job, so
every rule is checked by a second, independent engine.  The pieces here
are the shared expressions: lenient quote-time parsing, the message
decode, and exact decimal averages.
"""

from __future__ import annotations

from quoteflow.schemas import VENDOR_FIELD_NAMES


def utc(col: str) -> str:
    """A TIMESTAMP WITH TIME ZONE column as a UTC wall-clock TIMESTAMP."""
    return f"timezone('UTC', {col})"


def quote_time(col: str) -> str:
    """'y-M-d H:m:s' text with optional zero padding -> TIMESTAMP, else NULL."""
    date, clock = f"split_part({col}, ' ', 1)", f"split_part({col}, ' ', 2)"
    part = "CAST(split_part({}, '{}', {}) AS BIGINT)".format
    y, mo, d = part(date, "-", 1), part(date, "-", 2), part(date, "-", 3)
    h, mi, s = part(clock, ":", 1), part(clock, ":", 2), part(clock, ":", 3)
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} "
            f"[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') AND {h} < 24 AND {mi} < 60 AND {s} < 60 "
            f"THEN try(make_timestamp({y}, {mo}, {d}, {h}, {mi}, CAST({s} AS DOUBLE))) END)")


def price_ok(js: str, name: str) -> str:
    t, v = f"json_type({js}, '$.{name}')", f"json_extract_string({js}, '$.{name}')"
    return (f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND isfinite(TRY_CAST({v} AS DOUBLE)) AND abs(TRY_CAST({v} AS DOUBLE)) < 1e20))")


_STRINGS = ["from_currency_code", "from_currency_name", "to_currency_code", "to_currency_name",
            "last_refreshed", "time_zone"]
_PRICES = ["exchange_rate", "bid_price", "ask_price"]

def decoded_log_cte(where: str = "") -> str:
    """The decode rules over the quote_log view as a CTE prefix ending in ``decoded``.

    One row per seq (optionally only rows matching ``where``) with reason
    (null when decodable), the typed fields and the ticker.  Queries
    continue with ", next AS (...) SELECT ... FROM decoded".
    """
    cond = f" WHERE {where}" if where else ""
    return f"""
WITH log_rows AS (SELECT DISTINCT ON (seq) seq, key, value, {utc('arrival_ts')} AS arrival_ts
                  FROM quote_log{cond}),
log_text AS (SELECT *, try(decode(value)) AS txt FROM log_rows),
log_json AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                            THEN txt::JSON END AS js FROM log_text),
log_reason AS (SELECT *, CASE
        WHEN txt IS NULL THEN 'not_utf8'
        WHEN js IS NULL THEN 'not_json'
        WHEN json_type(js, '$.from_currency_code') IS DISTINCT FROM 'VARCHAR'
          OR json_type(js, '$.to_currency_code') IS DISTINCT FROM 'VARCHAR' THEN 'missing_code'
        WHEN NOT ({' AND '.join(price_ok('js', p) for p in _PRICES)}) THEN 'bad_price'
      END AS reason FROM log_json),
decoded AS (SELECT seq, key, arrival_ts, value, reason,
    {', '.join(f"CASE WHEN reason IS NULL THEN json_extract_string(js, '$.{f}') END AS {f}" for f in _STRINGS)},
    {', '.join(f"CASE WHEN reason IS NULL THEN CAST(json_extract_string(js, '$.{p}') AS DECIMAL(38,18)) END AS {p}" for p in _PRICES)},
    CASE WHEN reason IS NULL THEN json_extract_string(js, '$.from_currency_code')
                                  || json_extract_string(js, '$.to_currency_code') END AS ticker
  FROM log_reason)"""


def ticks_cte(where: str = "") -> str:
    """``decoded_log_cte`` plus ``ticks``: the highest seq per (ticker, last_refreshed)."""
    return decoded_log_cte(where) + f""",
ticks AS (SELECT ticker, last_refreshed, from_currency_code, from_currency_name, to_currency_code,
    to_currency_name, time_zone, exchange_rate, bid_price, ask_price, seq,
    CAST({quote_time('last_refreshed')} AS DATE) AS date, arrival_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, last_refreshed ORDER BY seq DESC) AS rn
        FROM decoded WHERE reason IS NULL) WHERE rn = 1)"""


DECODED_LOG_CTE = decoded_log_cte()
TICKS_CTE = ticks_cte()
PADDED_TIME = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
PRICE_TEXT = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def exact_avg_group(value: str) -> str:
    """Grouped average of non-null decimal(38,18) values, exact, half up to 22 places."""
    return _half_up_22(f"sum({_scaled(value)})", f"count({value})")


def normalized_replies_cte() -> str:
    """vendor_responses normalized: canonical fields, fetched_at, request_id and reason."""
    obj = "'$.\"Realtime Currency Exchange Rate\"'"
    label = {name: "'$.\"" + lbl + "\"'" for lbl, name in VENDOR_FIELD_NAMES}
    missing = " OR ".join(f"json_type(q, {label[n]}) IS NULL OR json_type(q, {label[n]}) = 'NULL'"
                          for _, n in VENDOR_FIELD_NAMES)
    price_ok = " AND ".join(
        f"(regexp_full_match(json_extract_string(q, {label[n]}), {PRICE_TEXT})"
        f" AND isfinite(TRY_CAST(json_extract_string(q, {label[n]}) AS DOUBLE)))"
        for n in _PRICES)
    fields = ", ".join(
        (f"CASE WHEN reason IS NULL THEN TRY_CAST(json_extract_string(q, {label[n]}) AS DOUBLE) END AS {n}"
         if n in _PRICES else f"CASE WHEN reason IS NULL THEN json_extract_string(q, {label[n]}) END AS {n}")
        for _, n in VENDOR_FIELD_NAMES)
    return f"""
WITH vj AS (SELECT response_id, request_id, {utc('fetched_at')} AS fetched_at, http_status, body,
    CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS js
  FROM vendor_responses),
vq AS (SELECT *, CASE WHEN json_type(js, {obj}) = 'OBJECT' THEN json_extract(js, {obj}) END AS q FROM vj),
vr AS (SELECT *, CASE WHEN http_status <> 200 OR body IS NULL THEN 'http_error'
                      WHEN q IS NULL THEN 'not_a_quote'
                      WHEN {missing} THEN 'missing_field'
                      WHEN NOT ({price_ok}) THEN 'bad_price' END AS reason FROM vq),
normalized AS (SELECT response_id, request_id, fetched_at, {fields}, reason FROM vr)"""


def _half_up_22(total: str, n: str) -> str:
    """total / n as decimal(38,22), half up (away from zero); total is scaled by 1e18."""
    q = f"((abs({total})) * 20000 + ({n})) // (2 * ({n}))"
    text = f"CAST({q} AS VARCHAR)"
    digits = f"lpad({text}, CAST(greatest(23, length({text})) AS INTEGER), '0')"
    sign = f"(CASE WHEN {total} < 0 THEN '-' ELSE '' END)"
    return (f"(CASE WHEN {n} > 0 THEN CAST({sign} || left({digits}, length({digits}) - 22) || '.' || "
            f"right({digits}, 22) AS DECIMAL(38,22)) END)")


def _scaled(value: str) -> str:
    # decimal(38,18) text always has 18 places: dropping the point scales by 1e18.
    return f"CAST(replace(CAST({value} AS VARCHAR), '.', '') AS HUGEINT)"


def exact_avg(value: str, frame: str) -> str:
    """Average of non-null decimal(38,18) values over a window frame, exact, half up to 22 places."""
    return _half_up_22(f"sum({_scaled(value)}) OVER ({frame})", f"count({value}) OVER ({frame})")


def hour_key(ts: str) -> str:
    return f"strftime({ts}, '%Y-%m-%dT%H:00:00Z')"
