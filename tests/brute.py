"""Plain-Python versions of the quote semantics, for checking the Spark jobs.

Everything here is written straight from the rules -- json, Decimal and
datetime over lists of rows -- with no Spark, so a test can compare the
two on small tables.
"""

from __future__ import annotations

import base64
import datetime as dt
import decimal
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

# Exact arithmetic for 38-digit decimals and their averages.
decimal.getcontext().prec = 100

Q18 = Decimal(1).scaleb(-18)
Q22 = Decimal(1).scaleb(-22)
PRICE_LIMIT = Decimal(10) ** 20  # decimal(38,18) holds values below 1e20

FIELDS = ["from_currency_code", "from_currency_name", "to_currency_code", "to_currency_name",
          "exchange_rate", "last_refreshed", "time_zone", "bid_price", "ask_price"]
PRICES = ["exchange_rate", "bid_price", "ask_price"]

_TIME = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")
_PADDED = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


class _Const:
    def __init__(self, name):
        self.name = name


def quote_time(text):
    """Parse 'y-M-d H:m:s' with optional padding; None when unreadable."""
    if not isinstance(text, str):
        return None
    m = _TIME.match(text)
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return None


def is_padded(text):
    return isinstance(text, str) and bool(_PADDED.match(text))


def price18(v):
    return v.quantize(Q18, rounding=ROUND_HALF_UP)


def decode(value: bytes):
    """(fields dict, None) for a decodable message, else (None, reason)."""
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return None, "not_utf8"
    try:
        obj = json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=_Const)
    except (ValueError, InvalidOperation):
        return None, "not_json"
    if not isinstance(obj, dict):
        return None, "not_json"
    if not isinstance(obj.get("from_currency_code"), str) or not isinstance(obj.get("to_currency_code"), str):
        return None, "missing_code"
    out = {}
    for f in FIELDS:
        v = obj.get(f)
        if f in PRICES:
            if v is None:
                out[f] = None
            elif isinstance(v, Decimal) and v.is_finite() and abs(v) < PRICE_LIMIT:
                out[f] = price18(v)
            else:
                return None, "bad_price"
        else:
            out[f] = v
    return out, None


def parse_log(rows):
    """rows: dicts with seq, key, value, arrival_ts.  -> (messages by seq, rejects by seq)."""
    seen, good, bad = set(), {}, {}
    for r in rows:
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        fields, reason = decode(r["value"])
        if reason:
            bad[r["seq"]] = {"seq": r["seq"], "arrival_ts": r["arrival_ts"], "reason": reason,
                             "value": bytes(r["value"])}
        else:
            m = dict(fields, seq=r["seq"], key=r["key"], arrival_ts=r["arrival_ts"],
                     ticker=fields["from_currency_code"] + fields["to_currency_code"])
            good[r["seq"]] = m
    return good, bad


def tick_table(messages):
    """Last arrival (highest seq) per (ticker, last_refreshed), with date."""
    best = {}
    for m in messages:
        k = (m["ticker"], m["last_refreshed"])
        if k not in best or m["seq"] > best[k]["seq"]:
            best[k] = m
    out = {}
    for k, m in best.items():
        t = quote_time(m["last_refreshed"])
        out[k] = dict(m, date=t.date() if t else None)
    return out


def sma_rows(rows, value="bid_price", periods=(10, 30, 60, 100), exact_n=False, order="ts"):
    """Per ticker in (order, seq) order: average of non-null values over N+1 (or N) rows."""
    by_ticker = {}
    for r in rows:
        by_ticker.setdefault(r["ticker"], []).append(r)
    out = []
    for series in by_ticker.values():
        series.sort(key=lambda r: (r[order], r["seq"]))
        for i, r in enumerate(series):
            row = dict(r)
            for p in periods:
                back = p - 1 if exact_n else p
                frame = [x[value] for x in series[max(0, i - back): i + 1] if x[value] is not None]
                row[f"sma_{p}"] = ((sum(frame) / len(frame)).quantize(Q22, rounding=ROUND_HALF_UP)
                                   if frame else None)
            out.append(row)
    return out


def hourly_window(ticks, lo, hi):
    """Lake rows of one hourly run over tick rows (text bounds, both included)."""
    rows = []
    for t in ticks:
        lr = t["last_refreshed"]
        if lo <= lr <= hi and quote_time(lr) is not None:
            rows.append(dict(t, ts=quote_time(lr)))
    return sma_rows(rows)


def b64_payload(data):
    """(text, error) of a standard base64 field decoded as UTF-8."""
    if data is None:
        return None, "bad_base64"
    try:
        raw = base64.b64decode(data, validate=True)
    except ValueError:
        return None, "bad_base64"
    try:
        return raw.decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_utf8"


LABELS = ["1. From_Currency Code", "2. From_Currency Name", "3. To_Currency Code",
          "4. To_Currency Name", "5. Exchange Rate", "6. Last Refreshed", "7. Time Zone",
          "8. Bid Price", "9. Ask Price"]
_PRICE_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def normalize_reply(status, body):
    """(canonical dict, None) or (None, reason) for one vendor reply."""
    if status != 200 or body is None:
        return None, "http_error"
    try:
        obj = json.loads(body)
    except ValueError:
        return None, "not_a_quote"
    quote = obj.get("Realtime Currency Exchange Rate") if isinstance(obj, dict) else None
    if not isinstance(quote, dict):
        return None, "not_a_quote"
    if any(quote.get(label) is None for label in LABELS):
        return None, "missing_field"
    out = {}
    for label, name in zip(LABELS, FIELDS):
        v = quote[label]
        if name in PRICES:
            if not isinstance(v, str) or not _PRICE_TEXT.match(v) or float(v) in (float("inf"), float("-inf")):
                return None, "bad_price"
            v = float(v)
        out[name] = v
    return out, None


def ingest(requests, responses, watch):
    """Accepted replies as {response_id: row with key} (plain-Python ingestion)."""
    req = {r["request_id"]: r for r in requests}
    active = {(w["from_currency"], w["to_currency"]) for w in watch if w["active"]}
    out = {}
    for r in responses:
        q = req.get(r["request_id"])
        if q is None or q["from_currency"] is None or q["to_currency"] is None:
            continue
        fields, reason = normalize_reply(r["http_status"], r["body"])
        if reason:
            continue
        t = quote_time(fields["last_refreshed"])
        if t is None or (fields["from_currency_code"], fields["to_currency_code"]) not in active:
            continue
        out[r["response_id"]] = dict(fields, response_id=r["response_id"],
                                     key=t.strftime("%Y-%m-%dT%H:00:00Z"))
    return out
