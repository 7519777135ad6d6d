"""Straightforward single-process versions of the jobs, used as the expected results.

They read the Parquet tables with pyarrow and follow each job's rules literally with Python's
json and html modules, independently of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import urllib.parse

import pyarrow.parquet as pq

FEED_KEYS = {"publication": "Publicacoes", "distribution": "Distribuicoes"}


def rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def strict_json(text):
    """(ok, value) for text after stripping white space."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text.strip(" \t\n\r\f\v"))
    except (ValueError, RecursionError):
        return False, None


def distinct_polls(tables_dir):
    seen = {}
    for r in rows(tables_dir, "feed_polls"):
        seen.setdefault(r["poll_id"], r)
    return list(seen.values())


def classify(poll):
    status, body, feed = poll["status"], poll["body"], poll["feed"]
    ok, v = strict_json(body)
    if status is None:
        return "transport_error", []
    if status == 401:
        return "unauthorized", []
    if 400 <= status <= 599:
        return "http_error", []
    if not ok:
        return "malformed", []
    if isinstance(v, list):
        return "ok", v if status < 400 else []
    if isinstance(v, dict):
        key = FEED_KEYS.get(feed)
        if key not in v:
            return "ok", []
        if isinstance(v[key], list):
            return "ok", v[key] if status < 400 else []
        return "malformed", []
    return "malformed", []


def item_key(el):
    if isinstance(el, dict) and "Id" in el and isinstance(el["Id"], int) and not isinstance(el["Id"], bool):
        return str(el["Id"])
    return None


def items(tables_dir, feed=None):
    out = []
    for p in distinct_polls(tables_dir):
        if feed is not None and p["feed"] != feed:
            continue
        if p["feed"] not in FEED_KEYS:
            continue
        _, els = classify(p)
        for pos, el in enumerate(els):
            out.append({"feed": p["feed"], "poll_id": p["poll_id"], "pos": pos, "item_key": item_key(el),
                        "item": el, "polled_at": p["polled_at"]})
    return out


def poll_outcomes(tables_dir):
    out = []
    for p in distinct_polls(tables_dir):
        outcome, els = classify(p)
        n = 0
        if outcome == "ok":
            ok, v = strict_json(p["body"])
            n = len(v) if isinstance(v, list) else len(v.get(FEED_KEYS.get(p["feed"]), []) or [])
        out.append((p["poll_id"], p["feed"], p["status"], outcome, n))
    return out


def _date(raw):
    if not isinstance(raw, str):
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:?\d{2})?", raw)
    try:
        if m:
            return dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S")
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4})", raw)
        if m:
            return dt.datetime(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None
    return None


def payload(feed, el):
    d = el if isinstance(el, dict) else {}
    desc = d.get("Descricao") if isinstance(d.get("Descricao"), str) else None
    pasta = d.get("Pasta")
    pasta = pasta if isinstance(pasta, int) and not isinstance(pasta, bool) else None
    when = _date(d.get("Data"))
    return {"descricao": desc, "ativo": True, "handlePasta": pasta,
            "tipoDocumento": {"publication": "Publicacao", "distribution": "Distribuicao"}[feed],
            "dataDocumento": when.strftime("%Y-%m-%dT%H:%M:%S") if when else None}


def delivered(status):
    return status is not None and status < 400


def distinct_attempts(tables_dir):
    seen = {}
    for r in rows(tables_dir, "deliveries"):
        seen.setdefault(r["attempt_id"], r)
    return list(seen.values())


def send_plan(tables_dir):
    done = {(r["feed"], r["item_key"]) for r in distinct_attempts(tables_dir) if delivered(r["status"])}
    first = {}
    for it in items(tables_dir):
        k = (it["feed"], it["item_key"])
        if it["item_key"] is None or k in done:
            continue
        if k not in first or (it["poll_id"], it["pos"]) < (first[k]["poll_id"], first[k]["pos"]):
            first[k] = it
    return {k: (v["poll_id"], v["pos"], payload(v["feed"], v["item"]), f"{k[0]}:{k[1]}") for k, v in first.items()}


def message_of(body):
    ok, v = strict_json(body)
    if ok and isinstance(v, dict) and isinstance(v.get("Message"), str):
        return v["Message"]
    return None


def ack_batches(tables_dir):
    per = {}
    for r in distinct_attempts(tables_dir):
        if r["feed"] == "publication" and delivered(r["status"]):
            per.setdefault(r["poll_id"], set()).add((r["pos"], r["item_key"]))
    out = {}
    for poll, pairs in per.items():
        ids, seen = [], set()
        for pos, key in sorted(pairs, key=lambda x: (x[0], x[1])):
            if key not in seen:
                seen.add(key)
                ids.append(int(key))
        out[poll] = (len(ids), {"Ids": ids})
    return out


def ack_cases(tables_dir):
    runs = {}
    for r in distinct_attempts(tables_dir):
        if r["feed"] != "distribution" or r["case_no"] in (None, ""):
            continue
        runs.setdefault((r["run_id"], r["case_no"]), []).append(delivered(r["status"]))
    return {case for (run, case), oks in runs.items() if all(oks)}


def record_state(tables_dir):
    per = {}
    for r in distinct_attempts(tables_dir):
        per.setdefault((r["feed"], r["item_key"]), []).append(r)
    out = {}
    for k, rs in per.items():
        ok = [r for r in rs if delivered(r["status"])]
        last = max(rs, key=lambda r: (r["sent_at"], r["attempt_id"]))
        out[k] = {"attempts": len(rs), "delivered": bool(ok),
                  "first_delivered_at": min((r["sent_at"] for r in ok), default=None),
                  "last_attempt_id": last["attempt_id"], "last_status": last["status"], "last_sent_at": last["sent_at"],
                  "rejected": sum(1 for r in rs if r["status"] is not None and r["status"] >= 400),
                  "no_reply": sum(1 for r in rs if r["status"] is None)}
    return out


def postback(content, status):
    text = content.decode("utf-8", errors="replace")
    m = re.match(r"(?:1\|#\|\|4\|)?[0-9]+\|pageRedirect\|\|([^|]*)\|", text)

    def dec(s):
        if s is None:
            return None
        if re.search(r"%(?![0-9A-Fa-f]{2})", s):
            return None
        return urllib.parse.unquote(s, errors="replace")

    target = dec(m.group(1)) if m else None
    if status != 200:
        outcome = "http_error"
    elif not m:
        outcome = "ok"
    else:
        path = target.split("?", 1)[0] if target is not None else None
        outcome = {"/Login": "login_required", "/PrivateError.aspx": "server_error"}.get(path, "redirect")

    def qv(name):
        if target is None or "?" not in target:
            return None
        for part in target.split("?", 1)[1].split("&"):
            if part.startswith(name + "="):
                return part[len(name) + 1:]
        return None

    exc = qv("ExceptionIdentifier") if outcome == "server_error" else None
    ret = dec(qv("ReturnUrl")) if outcome == "login_required" else None
    return outcome, target, exc, ret


def key_search(doc, needle):
    ok, v = strict_json(doc)
    if not ok or not isinstance(v, dict):
        return False, None, None
    pairs = json.loads(doc.strip(), object_pairs_hook=lambda p: p)
    found_key = found_val = None
    for k, val in pairs:
        if needle in k:
            found_key, found_val = k, val
            break
        if isinstance(val, list) and all(isinstance(x, tuple) and len(x) == 2 for x in val) and isinstance(v.get(k), dict):
            for kk, vv in val:
                if needle in kk:
                    found_key, found_val = kk, vv
                    break
    if found_key is None:
        return False, None, None

    def plain(x):
        if isinstance(x, list) and all(isinstance(e, tuple) and len(e) == 2 for e in x) and x:
            return {a: plain(b) for a, b in x}
        if isinstance(x, list):
            return [plain(e) for e in x]
        return x

    value = plain(found_val)
    if not value:
        return False, None, None
    return True, found_key, value


def required_missing(row, cols=("pub_user", "pub_secret", "dist_user", "dist_secret", "target_url", "target_token")):
    return ", ".join(c for c in cols if row[c] is None or row[c] == "")
