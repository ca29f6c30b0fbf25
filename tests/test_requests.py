"""Scoring-request validation, flattening and features on hand-written documents.

Every request body below is made up for the test.
"""

import datetime as dt
import json
import math

import pytest

from ledgerflow.sources import requests as rq
from ledgerflow.sources.tables import REQUESTS_SCHEMA, read_requests

T0 = dt.datetime(2026, 7, 1, 12, 0, 0)


def body(update="2026-06-30", balance=100.0, txs=None, **extra):
    doc = {"account": {"update_date": update, "balance": balance},
           "transactions": txs if txs is not None else [
               {"amount": -10.5, "date": "2025-12-01"}, {"amount": 20, "date": "2026-06-30"}]}
    doc.update(extra)
    return json.dumps(doc)


CASES = {
    1: (body(), None),
    2: (None, "malformed"),
    3: ('{"account": {"update_date": "2026-06-30"', "malformed"),
    4: ("[1, 2]", "malformed"),
    5: (json.dumps({"transactions": []}), "missing_field"),
    6: (body(balance=None), "missing_field"),
    7: (body(txs=[{"date": "2026-01-01"}]), "missing_field"),
    8: (json.dumps({"account": {"update_date": "2026-06-30", "balance": 1},
                    "transactions": "none"}), "missing_field"),
    9: (body(update="2026-02-30"), "bad_value"),
    10: (body(update="30/06/2026"), "bad_value"),
    11: (body(update="2026-06"), "bad_value"),
    12: (body(balance="12,5"), "bad_value"),
    13: (body(txs=[{"amount": True, "date": "2025-01-01"}]), "bad_value"),
    14: ("\n  " + body(balance="12.50", update="2026-6-30", note="café ☕") + "  \n", None),
    15: (body(txs=[]), None),
}


@pytest.fixture(scope="module")
def table(spark):
    rows = [(rid, T0, b) for rid, (b, _) in CASES.items()]
    rows.append((1, T0, CASES[1][0]))
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def test_schema_reasons(table):
    got = {r.request_id: r.reason for r in rq.schema_check(table).collect()}
    assert got == {rid: reason for rid, (_, reason) in CASES.items()}


def test_list_length_reported_for_objects(table):
    got = {r.request_id: r.n_transactions for r in rq.schema_check(table).collect()}
    assert got[1] == 2 and got[2] is None and got[15] == 0 and got[8] is None


def test_history_rules(spark):
    rows = [(1, T0, body()),
            (2, T0, body(txs=[])),
            (3, T0, body(txs=[{"amount": 1, "date": "2026-07-05"}])),
            (4, T0, body(txs=[{"amount": 1, "date": "2025-12-29"}])),
            (5, T0, body(txs=[{"amount": 1, "date": "2025-12-28"}]))]
    df = rq.with_history_reason(rq.distinct_requests(spark.createDataFrame(rows, REQUESTS_SCHEMA)))
    got = {r.request_id: r.reason for r in df.collect()}
    assert got == {1: None, 2: "no_transactions", 3: "future_transaction", 4: "short_history",
                   5: None}


def test_flatten_keeps_positions_and_copies(spark):
    txs = [{"amount": "-3.10", "date": "2025-11-01"}, {"amount": "-3.10", "date": "2025-11-01"},
           {"amount": 7, "date": "2025-1-2"}]
    df = spark.createDataFrame([(9, T0, body(txs=txs)), (9, T0, body(txs=txs))], REQUESTS_SCHEMA)
    rows = sorted(rq.flatten(df).collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == [0, 1, 2]
    assert [float(r.amount) for r in rows] == [-3.1, -3.1, 7.0]
    assert rows[2].date == dt.date(2025, 1, 2) and float(rows[0].balance) == 100.0


def brute_force_features(doc):
    u = dt.date.fromisoformat(doc["account"]["update_date"])
    inflow, outflow, recent = [0] * 6, [0] * 6, 0
    for t in doc["transactions"]:
        d = dt.date(*map(int, t["date"].split("-")))
        c = round(float(t["amount"]) * 100)
        age = (u - d).days // 30
        if age <= 5:
            recent += c
            k = 6 - age
            if c > 0:
                inflow[k - 1] += c
            elif c < 0:
                outflow[k - 1] += c
    bal = round(float(doc["account"]["balance"]) * 100)
    return [v / 100 for v in inflow] + [v / 100 for v in outflow] + [(bal - recent) / 100]


def test_features_match_brute_force(spark):
    txs = [{"amount": a, "date": f"2026-{m:02d}-{d:02d}"}
           for m in range(1, 7) for d, a in ((3, 1200.0), (9, -45.25), (21, -7.3))]
    txs += [{"amount": -99.99, "date": "2025-08-15"}, {"amount": 12.0, "date": "2025-12-31"}]
    doc = json.loads(body(balance=350.4, txs=txs))
    df = spark.createDataFrame([(4, T0, json.dumps(doc))], REQUESTS_SCHEMA)
    row = rq.request_features(df).collect()[0]
    got = [row[c] for c in row.__fields__[1:]]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, brute_force_features(doc)))


def test_edges_of_request_bodies(spark):
    # Made-up bodies: text after the object, repeated fields, numbers beyond the money type.
    one = '{"account": {"update_date": "2026-06-30", "balance": %s}, "transactions": [{"amount": -5, "date": "2025-06-01"}]%s}'
    good = one % ("1.5", "")
    bodies = {1: good, 2: good + good, 3: good + " x}", 4: " \n" + good + "\t", 5: one % ("2", ', "note": 1, "note": 2'),
              6: one % ("1e30", ""), 7: good + "," + good, 8: good + ',"end of request body",{}'}
    df = spark.createDataFrame([(i, dt.datetime(2026, 7, 1), b) for i, b in bodies.items()],
                               "request_id long, received_at timestamp, body string")
    got = {r.request_id: r.reason for r in rq.schema_check(df).collect()}
    assert got == {1: None, 2: "malformed", 3: "malformed", 4: None, 5: None, 6: None, 7: "malformed", 8: "malformed"}
    assert {r.request_id for r in rq.request_features(df).collect()} == {1, 4, 5, 6}


def test_fresh_sessions_agree(spark):
    body = ' {"account": {"update_date": "2026-06-30", "balance": 1}, "transactions": []}'
    for _ in range(5):
        df = spark.newSession().createDataFrame([(i, None, body) for i in range(50)],
                                                "request_id long, received_at timestamp, body string")
        assert rq.schema_check(df).where("reason IS NULL").count() == 50


def test_bodies_are_parsed_once(spark, sf001):
    plan = rq.request_features(read_requests(spark, sf001))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("parseJson") <= 4
