"""Property tests: encoded fields decode to themselves; any text is handled.

The sentences are built from random field values by a small encoder written
here for the test; the vessel data they carry is made up.
"""

from __future__ import annotations

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seatrace.operators import decode as D

SCHEMA = "path string, line_no long, value string, arrived_at timestamp"
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def pack(fields):
    """(value, width, signed) triples -> six-bit payload and pad count."""
    bits = ""
    for value, width, signed in fields:
        if signed and value < 0:
            value += 1 << width
        bits += format(value, f"0{width}b")
    pad = (-len(bits)) % 6
    bits += "0" * pad
    chars = []
    for i in range(0, len(bits), 6):
        v = int(bits[i:i + 6], 2)
        chars.append(chr(v + 48 if v < 40 else v + 56))
    return "".join(chars), pad


def sentence(payload, pad, total=1, part=1, seq=""):
    body = f"AIVDM,{total},{part},{seq},A,{payload},{pad}"
    x = 0
    for b in body.encode():
        x ^= b
    return f"!{body}*{x:02X}"


def sixbit_text(s, n):
    out = []
    for ch in s.ljust(n, "@"):
        c = ord(ch)
        out.append((c - 64 if c >= 64 else c, 6, False))
    return out


position = st.fixed_dictionaries({
    "msg_type": st.sampled_from([1, 2, 3]), "mmsi": st.integers(0, 2 ** 30 - 1),
    "nav_status": st.integers(0, 15), "rot": st.integers(0, 255),
    "sog": st.integers(0, 1023), "lng": st.integers(-(2 ** 27), 2 ** 27 - 1),
    "lat": st.integers(-(2 ** 26), 2 ** 26 - 1), "cog": st.integers(0, 4095),
    "heading": st.integers(0, 511), "utc_sec": st.integers(0, 63)})


@SETTINGS
@given(st.lists(position, min_size=1, max_size=5))
def test_position_fields_round_trip(spark, reports):
    values = []
    for r in reports:
        payload, pad = pack([(r["msg_type"], 6, False), (0, 2, False), (r["mmsi"], 30, False),
                             (r["nav_status"], 4, False), (r["rot"], 8, False),
                             (r["sog"], 10, False), (0, 1, False), (r["lng"], 28, True),
                             (r["lat"], 27, True), (r["cog"], 12, False),
                             (r["heading"], 9, False), (r["utc_sec"], 6, False),
                             (0, 25, False)])
        values.append(sentence(payload, pad))
    log = spark.createDataFrame([("ais/2021/05/06/t.nm4", i + 1, v, None)
                                 for i, v in enumerate(values)], SCHEMA)
    got = sorted(D.decoded_positions(log).collect(), key=lambda r: r.line_no)
    assert len(got) == len(reports)
    for g, r in zip(got, reports):
        assert (g.msg_type, g.mmsi, g.nav_status, g.rot, g.sog, g.lng, g.lat, g.cog,
                g.true_heading, g.utc_sec) == (r["msg_type"], r["mmsi"], r["nav_status"],
                                               r["rot"], r["sog"], r["lng"], r["lat"],
                                               r["cog"], r["heading"], r["utc_sec"])


six_bit_text = st.text(alphabet=string.ascii_uppercase + string.digits + " -./", max_size=20)


@SETTINGS
@given(mmsi=st.integers(0, 2 ** 30 - 1), ship_type=st.integers(0, 255),
       name=six_bit_text, dest=six_bit_text, split=st.booleans())
def test_voyage_fields_round_trip(spark, mmsi, ship_type, name, dest, split):
    fields = ([(5, 6, False), (0, 2, False), (mmsi, 30, False), (0, 2, False),
               (1234567, 30, False)] + sixbit_text("CALL", 7) + sixbit_text(name, 20)
              + [(ship_type, 8, False), (0, 30, False), (0, 4, False), (0, 20, False),
                 (0, 8, False)] + sixbit_text(dest, 20) + [(0, 2, False)])
    payload, pad = pack(fields)
    if split:
        values = [sentence(payload[:40], 0, 2, 1, 7), sentence(payload[40:], pad, 2, 2, 7)]
    else:
        values = [sentence(payload, pad)]
    log = spark.createDataFrame([("ais/2021/05/06/v.nm4", i + 1, v, None)
                                 for i, v in enumerate(values)], SCHEMA)
    got = D.decoded_voyages(log).collect()
    assert len(got) == 1
    g = got[0]
    assert (g.mmsi, g.ship_type, g.imo, g.callsign) == (mmsi, ship_type, 1234567, "CALL")
    assert g.name == name.rstrip(" ") and g.dest == dest.rstrip(" ")


@SETTINGS
@given(st.lists(st.text(max_size=120), min_size=1, max_size=8))
def test_any_text_is_handled(spark, values):
    log = spark.createDataFrame([("ais/2021/05/06/x.nm4", i + 1, v, None)
                                 for i, v in enumerate(values)], SCHEMA)
    frags = D.fragments(D.dated_lines(log), keep_rejected=True).collect()
    assert len(frags) == len(values)
    assert D.decoded_positions(log).count() <= len(values)
