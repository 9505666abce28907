"""Brute-force extraction of landed feed pages with ElementTree, for comparison with Spark.

Straightforward row-by-row Python over the collected table; only for small
test inputs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
import xml.etree.ElementTree as ET

import duckdb

WS = re.compile(r"[ \t\n\x0b\f\r]+")


def clean(s):
    if s is None:
        return None
    return WS.sub(" ", s).strip(" ")


def text(el, path):
    """Cleaned text of the first element at ``path`` ('' when empty), or None when missing."""
    node = el.find(path)
    if node is None:
        return None
    return clean(node.text or "")


def load_pages(base_dir):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT * FROM read_parquet('{base_dir}/feed_payloads.parquet')"
    ).fetchall()
    cols = ["run_id", "workstation_ak", "operation", "request_key", "page_no", "ok", "fetched_at", "payload"]
    return [dict(zip(cols, r)) for r in rows]


def usable(pages, operation):
    for p in pages:
        if p["operation"] != operation or not p["ok"] or p["payload"] is None:
            continue
        try:
            root = ET.fromstring(p["payload"])
        except ET.ParseError:
            continue
        yield p, root


def records(pages, operation, path):
    for p, root in usable(pages, operation):
        for pos, rec in enumerate(root.findall(path)):
            yield p, pos, rec


def localized(rec, locale, objtype, value_tag="value"):
    block = next((b for b in rec.findall("i18nlist/i18n") if text(b, "code") == locale), None)
    if block is None:
        return None
    field = next((f for f in block.findall("fieldlist/field") if text(f, "objtype") == objtype), None)
    return None if field is None else text(field, value_tag)


def to_dec(s):
    if s is None:
        return None
    try:
        d = decimal.Decimal(s)
    except decimal.InvalidOperation:
        return None
    if not d.is_finite():
        return None
    return d.quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)


def products(pages):
    good, bad = [], []
    for p, pos, rec in records(pages, "FindAllProducts", "productlist/product"):
        raw = {
            "ak": text(rec, "ak"), "code": text(rec, "code"), "sheetname": text(rec, "sheetname"),
            "currency": text(rec, "price/currency"), "net": text(rec, "price/net"),
            "tax": text(rec, "price/tax"), "gross": text(rec, "price/gross"),
        }
        nums = {k: to_dec(raw[k]) for k in ("net", "tax", "gross")}
        reasons = [k for k, v in raw.items() if v is None]
        reasons += [f"{k}:invalid" for k in ("net", "tax", "gross") if raw[k] is not None and nums[k] is None]
        key = (p["run_id"], p["workstation_ak"], p["page_no"], pos)
        if reasons:
            bad.append((*key, raw["ak"], tuple(reasons)))
            continue
        opt = [
            localized(rec, "en-US", "536"), localized(rec, "fr-FR", "536"),
            localized(rec, "en-US", "537"), localized(rec, "fr-FR", "537"), text(rec, "warning/account/dmgak"),
        ]
        good.append((*key, raw["ak"], raw["code"], raw["sheetname"], raw["currency"], nums["net"], nums["tax"],
                     nums["gross"], *[o if o is not None else "" for o in opt]))
    return good, bad


def localize(pages):
    out = []
    for p, pos, rec in records(pages, "FindAllProducts", "productlist/product"):
        ak = text(rec, "ak")
        if not ak:
            continue
        out.append((p["run_id"], p["workstation_ak"], p["page_no"], pos, ak,
                    localized(rec, "en-US", "536"), localized(rec, "en-US", "537"),
                    localized(rec, "fr-FR", "536"), localized(rec, "fr-FR", "537")))
    return out


def events(pages):
    out = []
    for p, pos, rec in records(pages, "FindAllEvents", "eventlist/event"):
        vals = [text(rec, "ak"), localized(rec, "en-US", "538"), localized(rec, "fr-FR", "538"),
                localized(rec, "en-US", "539"), localized(rec, "fr-FR", "539")]
        if all(v is not None for v in vals):
            out.append((p["run_id"], p["workstation_ak"], p["page_no"], pos, *vals))
    return out


def day_events(pages):
    best = {}
    for p, pos, rec in records(pages, "SearchEvent", "eventlist/event"):
        ak = text(rec, "ak")
        if not ak:
            continue
        day = _day(p["request_key"])
        so = text(rec, "sortorder")
        if so is None:
            sort = int(f"9{pos:06d}")
        else:
            sort = int(so) if re.fullmatch(r"[+-]?[0-9]+", so) else None
        key = (p["run_id"], p["workstation_ak"], day, ak)
        order = (p["page_no"], pos, sort is not None, sort or 0)
        if key not in best or order < best[key][0]:
            best[key] = (order, sort)
    return [(*k, v[1]) for k, v in best.items()]


def group_codes(pages):
    path = "statisticalgrouplist/statisticalgroup"
    rows = {(p["run_id"], p["workstation_ak"], text(rec, "code")) for p, _, rec in records(pages, "FindAllStatisticalGroup", path)}
    return [r for r in rows if r[2]]


def group_members(pages):
    """(run, tenant, code, product_ak, group position, event aks) with positions continued over pages."""
    groups = {}
    for p, root in usable(pages, "FindAllProductByStatGroup"):
        groups.setdefault((p["run_id"], p["workstation_ak"], p["request_key"]), []).append((p, root))
    out = []
    for (run, ws, code), plist in groups.items():
        offset = 0
        for p, root in sorted(plist, key=lambda x: (x[0]["page_no"], x[0]["fetched_at"])):
            recs = root.findall("productlist/product")
            for pos, rec in enumerate(recs):
                ak = text(rec, "ak")
                if ak:
                    evs = [clean(e.find("ak").text or "") if e.find("ak") is not None else None
                           for e in rec.findall("eventlist/eventbase")]
                    out.append((run, ws, code, ak, offset + pos, evs))
            offset += len(recs)
    return out


def group_events(pages):
    return list({(r, w, c, e) for r, w, c, _, _, evs in group_members(pages) for e in evs if e})


def group_products(pages):
    best = {}
    for r, w, c, ak, gpos, _ in group_members(pages):
        k = (r, w, c, ak)
        best[k] = max(best.get(k, -1), gpos)
    return [(*k, v) for k, v in best.items()]


def unusable(pages):
    out = {}
    for p in pages:
        if not p["ok"]:
            kind = "failed"
        elif p["payload"] is None:
            kind = "empty"
        else:
            try:
                ET.fromstring(p["payload"])
                continue
            except ET.ParseError:
                kind = "malformed"
        key = (p["run_id"], p["workstation_ak"], p["operation"], p["request_key"], p["page_no"])
        rank = {"failed": 0, "empty": 1, "malformed": 2}
        if key not in out or rank[kind] < rank[out[key]]:
            out[key] = kind
    return [(*k, v) for k, v in out.items()]


def _ts(s):
    if s is None or s in ("", "0"):
        return None
    try:
        return dt.datetime.fromisoformat(s)
    except ValueError:
        return None


def _day(s):
    if s is None or not re.match(r"^\d{4}-\d{2}-\d{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def _int(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None


def event_details(pages):
    """Winning detail record per (run, tenant, event): the largest page_no."""
    best = {}
    for p, pos, rec in records(pages, "ReadEventDetail", "event"):
        ak = text(rec, "ak")
        if not ak:
            continue
        key = (p["run_id"], p["workstation_ak"], ak)
        order = (p["page_no"], p["fetched_at"], pos)
        if key not in best or order > best[key][0]:
            best[key] = (order, rec)
    return {k: v[1] for k, v in best.items()}


def flat_details(pages):
    out = []
    for (run, ws, ak), rec in event_details(pages).items():
        names = {}
        for b in rec.findall("i18nlist/i18n"):
            names.setdefault(text(b, "code"), text(b, "name"))
        out.append((run, ws, ak, text(rec, "code"), _int(text(rec, "status")), text(rec, "location/ak"),
                    text(rec, "location/code"), names.get("en-US"), names.get("fr-FR"),
                    _ts(text(rec, "startdate")), _ts(text(rec, "enddate")),
                    _ts(text(rec, "firstsellableperformancedate"))))
    return out


def detail_children(pages):
    out = []
    for (run, ws, ak), rec in event_details(pages).items():
        for i, c in enumerate(rec.findall("categorylist/category")):
            out.append((run, ws, ak, "category", i, clean(c.text or ""), None, None, None, None))
        for i, c in enumerate(rec.findall("availabilitylist/availability")):
            cap = _int(text(c, "capacity"))
            out.append((run, ws, ak, "availability", i, None, _day(text(c, "date")), cap, None, None))
        for i, c in enumerate(rec.findall("performancelist/performance")):
            out.append((run, ws, ak, "performance", i, text(c, "ak"), _day(text(c, "date")), None, None, None))
        for i, c in enumerate(rec.findall("productlist/product")):
            out.append((run, ws, ak, "product", i, text(c, "ak"), None, None, text(c, "warning/kind"),
                        text(c, "warning/category")))
    return out
