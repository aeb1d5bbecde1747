"""Decoder tests: fixed sentences with known values, and whole-table checks
against the plain-Python decoder in ``brute.py``.

The sentences below were encoded from made-up values (vessel ids 200000001
and 200000002, an invented tanker) for the test.
"""

from __future__ import annotations

import datetime
from functools import reduce
from operator import xor

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from helpers import assert_same, spark_rows
from seatrace.functions.dates import path_date
from seatrace.functions.nmea import xor_checksum
from seatrace.functions.sixbit import char_value
from seatrace.operators import decode as D

# Made-up sentences for the test, with their checksums.
LINES = {
    1: "!AIVDM,1,1,,A,12vg20@01s0CM7PN2Vp2oBBV0000,0*0C",
    2: "!AIVDO,1,1,,,32vg20UP@:Jt8MQdm<H7b68N0000,0*7A",
    3: "!AIVDM,1,1,,B,22vg20OP?w<tSF0l4Q@>4?wp0000,0*77",
    4: "!AIVDM,1,1,,A,B2vg20@01s0CM7PN2Vp2oBBV0000,0*7F",
    5: "!AIVDM,1,1,,A,52vg20@29E45@E=C400EP4m0hF1@4pdE8000001@I0jDF5WdNLlSm51DQ0C@00000000000,2*1A",
    6: "!AIVDM,2,1,3,A,52vg20@29E45@E=C400EP4m0hF1@4pdE8000001@I0jDF5WdNLlSm51DQ0C@,0*18",
    7: "!AIVDM,2,2,3,A,00000000000,2*27",
    8: "!AIVDM,1,1,,A,12vg20@01s0CM7PN2Vp2oBBV000,0*3C",
    9: "!AIVDM,1,1,,A,12vg20@01s0CM7PN2Vp2oBBV000X,0*64",
    10: "$GPTXT,01,01,02,HELLO*0F",
    11: "!AIVDM,x,1,,A,12vg20@01s0CM7PN2Vp2oBBV0000,0*45",
}
SCHEMA = "path string, line_no long, value string, arrived_at timestamp"


def log_of(spark, files):
    rows = [(path, i + 1, value, None) for path, values in files.items()
            for i, value in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def one_file(spark, *numbers, path="ais/2021/02/01/rx.nm4"):
    return log_of(spark, {path: [LINES[n] for n in numbers]})


def test_sentence_rejects(spark):
    cases = {
        "no_start": [LINES[1][1:], ""],
        "illegal_char": ["!" + LINES[1]],
        "no_checksum": [LINES[1][:-3]],
        "bad_checksum": [LINES[1][:-2] + "0D"],
        None: ["[" + LINES[1] + "]", LINES[1][:-2] + "0c", LINES[1] + ","],
    }
    for reason, values in cases.items():
        out = D.validate_sentences(log_of(spark, {"ais/x.nm4": values})).collect()
        assert [r.reject_reason for r in out] == [reason] * len(values), (reason, values)


def test_fragment_rejects(spark):
    frags = D.fragments(log_of(spark, {"ais/x.nm4": [LINES[10], LINES[11],
                                                     LINES[1] + ",1412553600"]}),
                        keep_rejected=True)
    got = {r.line_no: (r.stage, r.reject_reason) for r in frags.collect()}
    assert got == {1: ("fragment", "not_ais"), 2: ("fragment", "bad_number"),
                   3: ("fragment", "field_count")}


def test_positions_known_values(spark):
    pos = D.decoded_positions(one_file(spark, 1, 2, 3, 4))
    reports = {r.line_no: r for r in D.position_reports(
        pos.withColumn("reject_reason", F.lit(None).cast("string"))).collect()}
    assert set(reports) == {1, 2, 3}          # line 4 is type 18
    r1, r2, r3 = reports[1], reports[2], reports[3]
    assert (r1.mmsi, r1.nav_status, r1.rot, r1.sog, r1.lat, r1.lng, r1.cog, r1.utc_sec) == \
        (200000001, 0, 0, 12.3, 52.5, 4.25, 73.3, 19)
    assert (r2.mmsi, r2.nav_status, r2.rot, r2.sog, r2.lat, r2.lng, r2.cog, r2.utc_sec) == \
        (200000002, 5, 129, 1.0, -33.5, -70.75, 196.0, 15)
    assert (r3.sog, r3.lat, r3.lng, r3.cog, r3.rot) == (102.3, 91.0, 181.0, 360.0, 128)
    assert r1.date == datetime.date(2021, 2, 1)


def test_mask_unavailable(spark):
    heads = D.decode_headers(D.messages(one_file(spark, 3)))
    masked = D.position_reports(D.decode_positions(heads), mask_unavailable=True).first()
    assert (masked.sog, masked.lat, masked.lng, masked.cog) == (None, None, None, None)


def test_type_check(spark):
    heads = D.decode_headers(D.messages(one_file(spark, 4)))
    assert D.decode_positions(heads).first().reject_reason == "wrong_type"
    assert D.decode_positions(heads, check_type=False).first().reject_reason is None


def test_voyage_known_values(spark):
    for numbers in ([5], [6, 7]):
        v = D.decode_voyages(D.decode_headers(D.messages(one_file(spark, *numbers)))).first()
        assert v.reject_reason is None
        assert (v.mmsi, v.imo, v.callsign, v.name, v.ship_type) == \
            (200000001, 9000001, "TEST1", "EXAMPLE TANKER", 80)
        assert (v.dim_bow, v.dim_stern, v.dim_port, v.dim_starboard) == (200, 50, 20, 22)
        assert (v.pos_type, v.eta, v.draught, v.dest) == (1, 424734, 115, "ROTTERDAM")


@pytest.mark.parametrize("numbers, messages, incomplete", [
    ([6], 0, 1), ([7], 0, 1), ([7, 6], 0, 2), ([6, 1, 7], 2, 0),
    ([6, 6, 7], 1, 1), ([6, 7, 7], 1, 1), ([6, 7, 6, 7], 2, 0)])
def test_assembly_runs(spark, numbers, messages, incomplete):
    out = D.messages(one_file(spark, *numbers)).collect()
    assert sum(r.reject_reason is None for r in out) == messages
    assert sum(r.reject_reason == "incomplete" for r in out) == incomplete


def test_message_rejects(spark):
    heads = D.decode_headers(D.messages(one_file(spark, 8, 9)))
    got = {r.line_no: r.reject_reason for r in heads.collect()}
    assert got[2] == "bad_payload"
    pos = {r.line_no: r.reject_reason for r in D.decode_positions(heads).collect()}
    assert pos == {1: "wrong_length"}


def test_path_dates(spark):
    paths = ["ais/2021/02/01/a.nm4", "ais/2021/3/7/a.nm4", "ais/incoming/a.nm4",
             "x/2021/02/30/2021/03/01/a", "deep/er/2022/12/31/b"]
    df = spark.createDataFrame([(p, 1, "", None) for p in paths], SCHEMA)
    got = {r.path: r.line_date for r in D.dated_lines(df).collect()}
    assert got == {p: brute.path_date(p) for p in paths}
    assert got["x/2021/02/30/2021/03/01/a"] == datetime.date(2021, 3, 1)


def _brute(folder):
    pdf = pd.read_parquet(f"{folder}/ais_log.parquet")
    rows = pdf.to_dict("records")
    for r in rows:
        if pd.isna(r["arrived_at"]):
            r["arrived_at"] = None
    return brute.decode_log(rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def decoded(request):
    folder = data_dir(request.param)
    return folder, _brute(folder)


def test_sentences_match_brute(spark, decoded):
    from seatrace.plans import log_jobs
    folder, ref = decoded
    got = spark_rows(log_jobs.sentence_validation(spark, folder))
    expected = [{"path": r["path"], "line_no": r["line_no"], "sentence": r["sentence"],
                 "reject_reason": validate_reason(r)} for r in ref["lines"]]
    assert_same(got, expected, ["path", "line_no", "sentence", "reject_reason"])


def validate_reason(r):
    return brute.validate(r["value"])[1]


def test_messages_match_brute(spark, decoded):
    from seatrace.plans import log_jobs
    folder, ref = decoded
    got = spark_rows(log_jobs.message_assembly(spark, folder))
    cols = ["path", "line_no", "n_parts", "payload", "channel", "pad_bits", "reject_reason"]
    assert_same(got, ref["messages"], cols)


def test_positions_match_brute(spark, decoded):
    from seatrace.plans import log_jobs
    folder, ref = decoded
    got = spark_rows(log_jobs.position_reports(spark, folder))
    expected = [{**p, "sog": p["sog"] / 10, "cog": p["cog"] / 10, "lat": p["lat"] / 600000,
                 "lng": p["lng"] / 600000} for p in ref["positions"]]
    assert_same(got, expected, ["path", "line_no", "date", "mmsi", "nav_status", "rot", "sog",
                                "lat", "lng", "cog", "utc_sec"])


def test_voyages_match_brute(spark, decoded):
    from seatrace.plans import log_jobs
    folder, ref = decoded
    got = [r for r in spark_rows(log_jobs.voyage_decoding(spark, folder))
           if r["reject_reason"] is None]
    assert_same(got, ref["voyages"], ["path", "line_no", "mmsi", "imo", "callsign", "name",
                                      "ship_type", "dest", "draught"])


def test_quarantine_matches_brute(spark, decoded):
    from collections import Counter
    from seatrace.plans import log_jobs
    folder, ref = decoded
    expected = Counter()
    for r in ref["lines"]:
        if r["reason"]:
            expected[(r["line_date"], r["reason"])] += 1
    for m in ref["messages"]:
        date = brute.path_date(m["path"])
        h = m.get("header")
        if m["reject_reason"] == "incomplete":
            expected[(date, "incomplete")] += m["n_parts"]
        elif h is None:
            expected[(date, "bad_payload")] += m["n_parts"]
        elif ((h["msg_type"] in (1, 2, 3) and h["bit_length"] != 168)
              or (h["msg_type"] == 5 and h["bit_length"] != 424)):
            expected[(date, "wrong_length")] += m["n_parts"]
    got = {(r.line_date, r.reason): r.lines
           for r in log_jobs.reject_quarantine(spark, folder).collect()}
    assert got == dict(expected)


def test_decode_plan_has_no_python(spark, small):
    from seatrace.plans import fleet_jobs
    plan = fleet_jobs.daily_fleet_activity(spark, small)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_payload_character_is_read_once(spark):
    """A report's decode reads some twenty characters, so each repeated read counts."""
    payloads = spark.createDataFrame([("0Ww`",)], "payload string")
    found = payloads.select(*(char_value(F.col("payload"), k).alias(f"v{k}") for k in range(5)))
    assert tuple(found.first()) == (0, 39, 63, 40, 0)
    assert str(char_value(F.col("payload"), 3)).count("substr") == 1


def test_checksum_is_the_xor_of_all_bytes(spark):
    # Made-up texts of all lengths around the end of the blocks, one with characters of several bytes.
    texts = ["AIVDM,1,1,,A,12vg20@01s0CM7PN2Vp2oBBV0000,0"[:n] for n in range(9)] + ["x%dé漢" % n * n for n in range(40)]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", xor_checksum(F.col("text")).alias("x"))
    assert {r.text: r.x for r in found.collect()} == {t: reduce(xor, t.encode(), 0) for t in texts}


def test_checksum_is_computed_once_per_line(spark, small):
    """Within the condition that tests it, it would be computed anew for each of its bits."""
    lines = spark.read.parquet(f"{small}/ais_log.parquet")
    plan = D.fragments(lines, keep_rejected=True)._jdf.queryExecution().optimizedPlan()
    assert "AS _xor" in plan.toString()


def test_path_is_searched_once_for_its_date(spark):
    paths = {"a/2021/02/03/x": "2021-02-03", "2021/02/30/2021/02/28/x": "2021-02-28", "a/2021/3/7/x": None,
             "a/2021/13/01/x": None, "2021/02/31/12/01/2020/02/29/x": "2020-02-29", "1500/02/29/x": None}
    found = spark.createDataFrame([(p,) for p in paths], "path string").select("path", path_date(F.col("path")).alias("d"))
    assert {r.path: r.d and str(r.d) for r in found.collect()} == paths
    assert str(path_date(F.col("path"))).count("regexp_extract(") == 2  # the second only where the first is no date
