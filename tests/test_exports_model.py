"""Exports compared with a plain-Python model of the same rules, row by row."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from docmigrate import jobs

STATUS = "status"


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def ms(ts):
    if ts is None:
        return None
    ts = ts.astimezone(dt.timezone.utc)
    return ts.strftime("%Y-%m-%dT%H:%M:%S.") + f"{ts.microsecond // 1000:03d}Z"


def strip(v):
    if isinstance(v, dict):
        return {k: strip(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [strip(x) for x in v]
    return v


def parse(text):
    if text is None:
        return None
    try:
        return json.loads(text)
    except ValueError:
        return None


def as_text(v):
    return v if isinstance(v, str) else json.dumps(v)


def nulls_last(*values):
    return tuple(x for v in values for x in ((v is None), v if v is not None else 0))


def labels(folder):
    return {r["statusId"]: r["status"].upper().replace(" ", "_") for r in load(folder, "status_code")}


def update_entry(r, created):
    return strip({"id": r["id"], "note": r["note"], "createdBy": r["createdBy"],
                  "createdAt": {"$date": created}, "updatedProperty": r["updatedProperty"],
                  "newValue": r["newValue"], "oldValue": r["oldValue"], "eventType": r["eventType"]})


def histories(rows, key, trunc=False):
    by = defaultdict(list)
    for r in rows:
        if r[key] is not None:
            by[r[key]].append(r)
    out = {}
    for k, items in by.items():
        def order(r):
            t = r["createdAt"]
            if trunc and t is not None:
                t = t.replace(microsecond=t.microsecond // 1000 * 1000)
            return nulls_last(t, r["id"])
        out[k] = [update_entry(r, ms(r["createdAt"])) for r in sorted(items, key=order)]
    return out


def claim_model(folder):
    lab = labels(folder)
    herds = {}
    for h in load(folder, "herd"):
        herds.setdefault((h["id"], str(h["version"])), h)
    upd = histories(load(folder, "claim_update_history"), "reference")
    seen, out = set(), []
    for c in load(folder, "claim"):
        key = tuple(sorted((k, str(v)) for k, v in c.items()))
        if key in seen:
            continue
        seen.add(key)
        p = parse(c["data"])
        data = None
        herd = {}
        if isinstance(p, dict):
            d = {k: v for k, v in p.items() if k not in ("herdId", "herdVersion", "herdAssociatedAt")}
            for k in ("dateOfVisit", "dateOfTesting"):
                if k in p:
                    d[k] = {"$date": p[k]}
            data = strip(d)
            hid = as_text(p["herdId"]) if p.get("herdId") is not None else None
            hver = as_text(p["herdVersion"]) if p.get("herdVersion") is not None else None
            h = herds.get((hid, hver)) if hid is not None and hver is not None else None
            herd = {}
            if h:
                herd.update({"id": h["id"], "version": h["version"], "name": h["herdName"],
                             "reasons": h["herdReasons"], "cph": h["cph"]})
            if "herdAssociatedAt" in p:
                herd["associatedAt"] = {"$date": p["herdAssociatedAt"]}
            herd = strip(herd)
        elif p is not None:
            data = strip(p)
        out.append((c["reference"], "FOLLOW_UP" if c["type"] == "E" else "REVIEW", lab.get(c["statusId"]),
                    json.dumps(data, sort_keys=True), json.dumps(herd, sort_keys=True),
                    json.dumps(upd.get(c["reference"], []), sort_keys=True)))
    return Counter(out)


def spark_rows(df, cols):
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            vals.append(json.dumps(json.loads(v), sort_keys=True) if c in JSON_COLS and v is not None else
                        ("null" if c in JSON_COLS else v))
        out.append(tuple(vals))
    return Counter(out)


JSON_COLS = {"data", "herd", "updateHistory", "contactHistory", "redactionHistory", "flags", "organisation"}


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_claim_documents_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    got = spark_rows(jobs.claim_documents(spark, folder),
                     ["reference", "type", "status", "data", "herd", "updateHistory"])
    assert got == claim_model(folder)


def application_model(folder, app_type):
    lab = labels(folder)
    contacts = defaultdict(list)
    for r in load(folder, "contact_history"):
        if r["applicationReference"] is not None:
            contacts[r["applicationReference"]].append(r)
    redacts = defaultdict(list)
    for r in load(folder, "application_redact"):
        redacts[r["reference"]].append(r)
    flags = defaultdict(list)
    for r in load(folder, "flag"):
        if r["applicationReference"] is not None:
            flags[r["applicationReference"]].append(r)
    if app_type == "EE":
        upd = histories(load(folder, "application_update_history"), "applicationReference")
    else:
        cols = ["id", "applicationReference", "note", "updatedProperty", "newValue", "oldValue",
                "eventType", "createdAt", "createdBy"]
        both = [{c: r[c] for c in cols} for r in load(folder, "application_update_history")]
        both += [{c: r[c] for c in cols} for r in load(folder, "claim_update_history")]
        upd = histories(both, "applicationReference", trunc=True)
    keys = ["confirmCheckDetails", "offerStatus", "declaration", "reference"]
    if app_type == "VV":
        keys += ["whichReview", "eligibleSpecies", "vetName", "vetRcvs", "urnResult", "detailsCorrect",
                 "visitDate", "dateOfClaim", "animalsTested", "dateOfTesting"]
    seen, out = set(), []
    for a in load(folder, "application"):
        if a["type"] != app_type:
            continue
        p = parse(a["data"])
        canon = json.dumps(p, sort_keys=True) if a["data"] is not None and p is not None else a["data"]
        dedupe = (a["reference"], a["createdAt"], a["updatedAt"], a["createdBy"], a["updatedBy"], canon,
                  lab.get(a["statusId"]), a["eligiblePiiRedaction"])
        if app_type == "VV":
            dedupe += (a["claimed"],)
        if dedupe in seen:
            continue
        seen.add(dedupe)
        d = {}
        if isinstance(p, dict):
            for k in keys:
                if k not in p:
                    continue
                v = p[k]
                if k == "visitDate":
                    v = {"$date": v}
                elif k == "dateOfClaim":
                    v = {"$date": as_text(v) if v is not None else None}
                d[k] = v
        org = p.get("organisation") if isinstance(p, dict) else None
        ref = a["reference"]
        contact = [strip({"id": c["id"], **{k: (parse(c["data"]) or {}).get(k) for k in ("field", "oldValue", "newValue")},
                          "createdAt": {"$date": ms(c["createdAt"])}})
                   for c in sorted(contacts.get(ref, []), key=lambda c: nulls_last(c["createdAt"], c["id"]))]
        red = sorted(redacts.get(ref, []), key=lambda r: nulls_last(r["createdAt"], r["id"]))
        redaction = {}
        if red:
            r = red[0]
            redaction = strip({"id": r["id"], "retryCount": r["retryCount"], "createdBy": r["createdBy"],
                               "createdAt": {"$date": ms(r["createdAt"])} if r["createdAt"] else None,
                               "requestedDate": {"$date": ms(r["requestedDate"])} if r["requestedDate"] else None,
                               "status": r["status"], "data": parse(r["data"]), "success": r["success"],
                               "redactedSbi": r["redactedSbi"]})
        fl = [strip({"id": f["id"], "note": f["note"], "createdBy": f["createdBy"],
                     "createdAt": {"$date": ms(f["createdAt"])}, "deletedBy": f["deletedBy"],
                     "deletedAt": {"$date": ms(f["deletedAt"])} if f["deletedAt"] else None,
                     "deletedNote": f["deletedNote"], "appliesToMh": f["appliesToMh"],
                     "deleted": f["deletedBy"] is not None})
              for f in sorted(flags.get(ref, []), key=lambda f: f["id"])]
        out.append((ref, lab.get(a["statusId"]), json.dumps(strip(d), sort_keys=True),
                    json.dumps(org, sort_keys=True), json.dumps(upd.get(ref, []), sort_keys=True),
                    json.dumps(contact, sort_keys=True), json.dumps(redaction, sort_keys=True),
                    json.dumps(fl, sort_keys=True)))
    return Counter(out)


APP_COLS = ["reference", "status", "data", "organisation", "updateHistory", "contactHistory",
            "redactionHistory", "flags"]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_new_application_documents_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    assert spark_rows(jobs.new_application_documents(spark, folder), APP_COLS) == application_model(folder, "EE")


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_old_application_documents_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    assert spark_rows(jobs.old_application_documents(spark, folder), APP_COLS) == application_model(folder, "VV")


def comms_model(p):
    if not isinstance(p, dict):
        return strip(p)
    out = json.loads(json.dumps(p))
    data = (out.get("outboundMessage") or {}).get("data") if isinstance(out.get("outboundMessage"), dict) else None
    if isinstance(data, dict) and "commsAddress" in data:
        data["commsAddresses"] = data.pop("commsAddress")
    for path in (["inboundMessage", "customParams", "link_to_file"],
                 ["outboundMessage", "data", "personalisation", "link_to_file"]):
        node = out
        for step in path:
            node = node.get(step) if isinstance(node, dict) else None
        if isinstance(node, dict) and "file" in node:
            node["file"] = "Base64NotMigrated"
    return strip(out)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_comms_and_payment_documents_match_model(spark, request, which):
    folder = request.getfixturevalue(which)
    want = Counter(
        (r["id"], json.dumps(comms_model(parse(r["data"])), sort_keys=True) if r["data"] is not None else "null")
        for r in load(folder, "message_log")
    )
    got = Counter((r.legacyId, json.dumps(json.loads(r.data), sort_keys=True) if r.data is not None else "null")
                  for r in jobs.comms_documents(spark, folder).collect())
    assert got == want
    want_pay = Counter(
        (r["id"], r["applicationReference"],
         json.dumps(strip(parse(r["data"])), sort_keys=True), json.dumps(strip(parse(r["paymentResponse"])), sort_keys=True),
         None if r["frn"] is None else str(r["frn"]))
        for r in load(folder, "payment")
    )
    got_pay = Counter(
        (r.legacyId, r.reference, json.dumps(json.loads(r.data) if r.data else None, sort_keys=True),
         json.dumps(json.loads(r.paymentResponse) if r.paymentResponse else None, sort_keys=True), r.frn)
        for r in jobs.payment_documents(spark, folder).collect()
    )
    assert got_pay == want_pay
