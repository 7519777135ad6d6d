"""More plain-Python versions of the jobs, following each job's rules literally."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict

from tests import brute
from tests.brute import delivered, distinct_attempts, distinct_polls, items, rows, strict_json

WS = " \t\n\r\f\v"


def envelope_shapes(d):
    out = Counter()
    for p in distinct_polls(d):
        body, feed, st = p["body"], p["feed"], p["status"]
        ok, v = strict_json(body)
        if body is None:
            shape = "no_body"
        elif not ok:
            shape = "invalid"
        elif isinstance(v, list):
            shape = "bare_array"
        elif isinstance(v, dict):
            key = brute.FEED_KEYS.get(feed)
            if key not in v:
                shape = "key_missing"
            elif isinstance(v[key], list):
                shape = "wrapped"
            else:
                shape = "key_bad"
        else:
            shape = "scalar"
        cls = "none" if st is None else f"{st // 100}xx"
        out[(feed, cls, shape)] += 1
    return dict(out)


def outcomes_by_poll(d):
    return {o[0]: o for o in brute.poll_outcomes(d)}


def account_health(d):
    outs = outcomes_by_poll(d)
    per = defaultdict(lambda: Counter())
    last = {}
    recs = Counter()
    for p in distinct_polls(d):
        o = outs[p["poll_id"]]
        per[p["account_id"]][o[3]] += 1
        recs[p["account_id"]] += o[4]
        if o[3] == "ok":
            last[p["account_id"]] = max(last.get(p["account_id"], p["polled_at"]), p["polled_at"])
    out = {}
    for a in rows(d, "feed_accounts"):
        c = per.get(a["account_id"], Counter())
        out[a["account_id"]] = (a["active"], sum(c.values()), c["ok"], c["unauthorized"], c["http_error"],
                                c["transport_error"], c["malformed"], recs.get(a["account_id"], 0),
                                last.get(a["account_id"]))
    return out


def _by_account(d):
    acc = defaultdict(list)
    for p in distinct_polls(d):
        acc[p["account_id"]].append(p)
    for ps in acc.values():
        ps.sort(key=lambda p: (p["polled_at"], p["poll_id"]))
    return acc


def streaks(d, n=3):
    outs = outcomes_by_poll(d)
    res = set()
    for a, ps in _by_account(d).items():
        run = []
        for p in ps + [None]:
            if p is not None and outs[p["poll_id"]][3] == "unauthorized":
                run.append(p)
                continue
            if len(run) >= n:
                res.add((a, run[0]["poll_id"], run[-1]["poll_id"], run[0]["polled_at"], run[-1]["polled_at"], len(run)))
            run = []
    return res


def gaps(d, limit=72):
    res = set()
    for a, ps in _by_account(d).items():
        for x, y in zip(ps, ps[1:]):
            h = (y["polled_at"] - x["polled_at"]).total_seconds() / 3600
            if h > limit:
                res.add((a, x["poll_id"], y["poll_id"], round(h, 6)))
    return res


def late(d):
    ps = distinct_polls(d)
    acc = defaultdict(list)
    for p in ps:
        acc[p["account_id"]].append(p)
    res = {}
    for p in ps:
        h = (p["landed_at"] - p["polled_at"]).total_seconds() / 3600
        if h > 24:
            over = sum(1 for q in acc[p["account_id"]] if q["poll_id"] != p["poll_id"]
                       and q["polled_at"] > p["polled_at"] and q["landed_at"] < p["landed_at"])
            res[p["poll_id"]] = (round(h, 6), over)
    return res


def reason(body):
    m = brute.message_of(body)
    if m is not None:
        return m
    return "(empty)" if body in (None, "") else "(non-json)"


def messages_top(d, k=20):
    per = defaultdict(lambda: [0, set()])
    for r in distinct_attempts(d):
        if r["status"] is not None and r["status"] >= 400:
            e = per[(r["status"], reason(r["body"]))]
            e[0] += 1
            e[1].add((r["feed"], r["item_key"]))
    res = {}
    for key, (n, recs) in per.items():
        rank = 1 + sum(1 for m, _ in per.values() if m > n)
        if rank <= k:
            res[key] = (n, len(recs), rank)
    return res


def folder_rates(d, min_attempts=20):
    per = defaultdict(list)
    for r in distinct_attempts(d):
        per[r["folder_id"]].append(r)
    res = {}
    for f, rs in per.items():
        if len(rs) < min_attempts:
            continue
        failed = sum(1 for r in rs if r["status"] is None or r["status"] >= 400)
        recs = defaultdict(bool)
        for r in rs:
            recs[(r["feed"], r["item_key"])] |= delivered(r["status"])
        res[f] = (len(rs), failed, round(failed / len(rs), 9), len(recs), sum(1 for v in recs.values() if not v))
    return res


def dedup(d):
    per = defaultdict(list)
    for i in items(d):
        if i["item_key"] is not None:
            per[(i["feed"], i["item_key"])].append(i)
    res = {}
    for k, cs in per.items():
        first = min(cs, key=lambda c: (c["poll_id"], c["pos"]))
        variants = {json.dumps(c["item"], sort_keys=True) for c in cs}
        by_t = sorted(cs, key=lambda c: (c["polled_at"], c["poll_id"], c["pos"]))
        res[k] = dict(first_poll_id=first["poll_id"], first_pos=first["pos"], copies=len(cs),
                      polls=len({c["poll_id"] for c in cs}), first_polled_at=by_t[0]["polled_at"],
                      last_polled_at=max(c["polled_at"] for c in cs), variants=len(variants),
                      first_item=by_t[0]["item"], last_item=by_t[-1]["item"],
                      first_copy_t=by_t[0]["polled_at"], last_copy_t=by_t[-1]["polled_at"])
    return res


def latest(d, feed=None):
    res = {}
    for i in items(d, feed):
        if i["item_key"] is None:
            continue
        k = (i["feed"], i["item_key"])
        if k not in res or (i["polled_at"], i["poll_id"], i["pos"]) > (res[k]["polled_at"], res[k]["poll_id"], res[k]["pos"]):
            res[k] = i
    return res


def _s(item, key):
    v = item.get(key) if isinstance(item, dict) else None
    return v if isinstance(v, str) else None


def case_kind(raw):
    pat = r"[0-9]{7}-[0-9]{2}\.[0-9]{4}\.[0-9]\.[0-9]{2}\.[0-9]{4}"
    if raw is None:
        return "missing"
    if raw.strip(WS) == "":
        return "blank"
    if re.fullmatch(pat, raw):
        return "formatted"
    if re.fullmatch(pat, raw.strip(WS)):
        return "padded"
    if re.fullmatch(r"[0-9]{20}", raw):
        return "digits_only"
    return "other"


def case_numbers(d):
    res = {}
    for k, i in latest(d).items():
        raw = _s(i["item"], "NumeroProcesso")
        digits = None if raw is None else re.sub(r"[^0-9]", "", raw)
        fmt = None
        if digits is not None and len(digits) == 20:
            fmt = f"{digits[:7]}-{digits[7:9]}.{digits[9:13]}.{digits[13]}.{digits[14:16]}.{digits[16:]}"
        res[k] = (raw, case_kind(raw), digits, fmt)
    return res


def date_forms(d):
    res = {}
    for k, i in latest(d).items():
        it = i["item"] if isinstance(i["item"], dict) else {}
        if "Data" not in it or it["Data"] is None:
            res[k] = (None, "missing", None)
            continue
        raw = it["Data"]
        if not isinstance(raw, str):
            res[k] = (None, "invalid", None)
            continue
        when = brute._date(raw)
        if when is None:
            form = "invalid"
        elif re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", raw):
            form = "iso"
        elif "T" in raw:
            form = "iso_offset"
        else:
            form = "day_first"
        res[k] = (raw, form, when)
    return res


def fold(s):
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()


def court_kinds(d):
    out = Counter()
    for k, i in latest(d, "publication").items():
        tipo = _s(i["item"], "Tipo")
        month = i["polled_at"].date().replace(day=1)
        out[(month, _s(i["item"], "Orgao"), None if tipo is None else fold(tipo))] += 1
    return dict(out)


def case_key(raw):
    if raw is None:
        return None
    digits = re.sub(r"[^0-9]", "", raw)
    return digits or None


def parties(d):
    recs, cases = defaultdict(set), defaultdict(set)
    for k, i in latest(d, "distribution").items():
        partes = i["item"].get("Partes") if isinstance(i["item"], dict) else None
        if not isinstance(partes, list):
            continue
        ck = case_key(_s(i["item"], "NumeroProcesso"))
        for p in partes:
            if isinstance(p, str) and p.strip(WS):
                name = p.strip(WS).lower()
                recs[name].add(k[1])
                if ck is not None:
                    cases[name].add(ck)
    return {n: (len(recs[n]), len(cases[n])) for n in recs}


def claims(d):
    per = defaultdict(list)
    for k, i in latest(d, "distribution").items():
        it = i["item"] if isinstance(i["item"], dict) else {}
        v = it.get("ValorCausa")
        if isinstance(v, bool):
            val = None
        elif isinstance(v, (int, float)):
            val = float(v)
        elif isinstance(v, str) and re.fullmatch(r"[0-9]+(\.[0-9]+)?", v):
            val = float(v)
        else:
            val = None
        per[_s(it, "Orgao")].append(val)
    res = {}
    for court, vals in per.items():
        ok = [v for v in vals if v is not None]
        res[court] = (len(vals), len(ok), round(sum(ok), 4) if ok else None, max(ok) if ok else None)
    return res


def error_kinds(d):
    res = {}
    for r in distinct_attempts(d):
        if r["status"] is not None and r["status"] >= 400:
            res[("delivery", r["attempt_id"])] = (r["status"],) + _kind(r["body"])
    for p in distinct_polls(d):
        if p["status"] is not None and p["status"] >= 400:
            res[("poll", p["poll_id"])] = (p["status"],) + _kind(p["body"])
    return res


def _kind(body):
    m = brute.message_of(body)
    ok, _ = strict_json(body)
    if m is not None:
        return "json_message", m
    if ok:
        return "json_other", None
    if body is not None and body.strip(WS).startswith("<"):
        return "html", None
    if body is None or body.strip(WS) == "":
        return "empty", None
    return "text", None


def orphans(d):
    its = {(i["feed"], i["poll_id"], i["pos"]): i["item_key"] for i in items(d)}
    polls = {p["poll_id"] for p in rows(d, "feed_polls")}
    res = {}
    for r in distinct_attempts(d):
        k = (r["feed"], r["poll_id"], r["pos"])
        if k in its and its[k] == r["item_key"]:
            continue
        res[r["attempt_id"]] = "no_poll" if r["poll_id"] not in polls else ("no_record" if k not in its else "key_mismatch")
    return res


def archive_versions(d):
    per = defaultdict(list)
    for r in rows(d, "reply_archive"):
        per[r["name"].strip(WS).lower()].append(r)
    res = {}
    for f, rs in per.items():
        last = max(rs, key=lambda r: r["seq"])
        res[f] = (len({r["name"] for r in rs}), len(rs), last["seq"], last["name"], len({r["content"] for r in rs}) > 1)
    return res


def settings_history(d):
    cols = ("pub_user", "pub_secret", "dist_user", "dist_secret", "target_url", "target_token")
    per = defaultdict(list)
    for r in rows(d, "relay_settings"):
        per[r["environment"]].append(r)
    res = {}
    for env, rs in per.items():
        rs.sort(key=lambda r: (r["updated_at"], r["deploy_id"]))
        prev = None
        for r in rs:
            miss = [c for c in cols if r[c] is None or r[c] == ""]
            if prev is not None and miss != prev:
                res[r["deploy_id"]] = (env, ", ".join(c for c in miss if c not in prev), ", ".join(c for c in prev if c not in miss))
            prev = miss
    return res


def operations(d):
    res = set()
    for doc in rows(d, "api_docs"):
        ok, v = strict_json(doc["doc"])
        if not ok or not isinstance(v, dict) or not isinstance(v.get("paths"), dict):
            continue
        for path, pv in v["paths"].items():
            if not isinstance(pv, dict):
                continue
            for method, mv in pv.items():
                if isinstance(mv, dict):
                    op = mv.get("operationId")
                    res.add((doc["doc_id"], path, method, op if isinstance(op, str) else None))
    return res


def invalid_docs(d):
    res = {}
    for doc in rows(d, "api_docs"):
        ok, v = strict_json(doc["doc"])
        r = "invalid_json" if not ok else "not_object" if not isinstance(v, dict) else (
            "no_paths" if not isinstance(v.get("paths"), dict) else None)
        if r:
            res[doc["doc_id"]] = (r, len(doc["doc"]))
    return res


def field_profile(d):
    counts, objs = Counter(), Counter()
    names = {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object", type(None): "null"}
    for i in items(d):
        if isinstance(i["item"], dict):
            objs[i["feed"]] += 1
            for k, v in i["item"].items():
                counts[(i["feed"], k, names[type(v)])] += 1
    return {k: (n, n / objs[k[0]]) for k, n in counts.items()}


def schema_drift(d):
    weeks = defaultdict(set)
    for i in items(d):
        if isinstance(i["item"], dict):
            wk = i["polled_at"].date() - dt.timedelta(days=i["polled_at"].weekday())
            weeks[(i["feed"], wk)] |= set(i["item"])
    res = set()
    for feed in {f for f, _ in weeks}:
        ws = sorted(w for f, w in weeks if f == feed)
        for a, b in zip(ws, ws[1:]):
            for f in weeks[(feed, b)] - weeks[(feed, a)]:
                res.add((feed, b, f, "added"))
            for f in weeks[(feed, a)] - weeks[(feed, b)]:
                res.add((feed, b, f, "removed"))
    return res
