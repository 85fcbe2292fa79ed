"""Decoding and flattening of metric messages on small hand-built rows, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from loadcast.operators import points as pts
from loadcast.sources import envelopes as env
from loadcast.sources import schemas

T0 = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)

# Made-up payloads for the test: one good message with mixed point encodings,
# a truncated one, null, empty and value-less dat, a spelling variant and a
# redelivered copy.
GOOD = ('{"dat":[{"endpoint":" 10.0.0.1 ","counter":"cpu.loadavg.1","step":30,"start":"5","end":1,'
        '"comparsion":"7","values":[{"timestamp":1629168450,"value":1.37},{"timestamp":"1629171125","value":"2.05"},'
        '{"timestamp":1629175040,"value":"NaN"},{"timestamp":"x","value":"-"}]}],"err":""}')
ROWS = [
    (1, 0, "relay", T0, GOOD),
    (1, 0, "relay", T0, GOOD),
    (2, 1, None, T0, '{"dat":[{"endpoint"'),
    (3, 2, "a", T0, '{"dat":null,"err":"boom"}'),
    (4, 3, "a", T0, '{"dat":[],"err":""}'),
    (5, 4, "a", T0, '{"dat":[{"endpoint":"h2","values":null},{"endpoint":"h3","values":[]}]}'),
]


@pytest.fixture()
def envelopes(spark):
    return spark.createDataFrame(ROWS, schemas.TABLES["envelopes"])


def test_status_and_counts(envelopes):
    got = {r.kafka_offset: r for r in env.decode(envelopes).collect()}
    assert len(got) == 5
    assert got[1].status == "ok" and got[1].n_fragments == 1 and got[1].n_points == 4 and not got[1].has_err
    assert got[2].status == "malformed" and got[2].err is None
    assert got[3].status == "null_dat" and got[3].has_err and got[3].err == "boom"
    assert got[4].status == "empty_dat" and got[4].n_points == 0
    assert got[5].status == "ok" and got[5].n_fragments == 2 and got[5].n_points == 0


def test_points_are_typed_strictly(envelopes):
    rows = sorted(pts.flatten_points(envelopes).collect(), key=lambda r: r.point_pos)
    assert [r.point_pos for r in rows] == [0, 1, 2, 3]
    assert {r.ip for r in rows} == {"10.0.0.1"}
    assert rows[0].time_stamp == dt.datetime(2021, 8, 17, 10, 47, 30)
    assert rows[1].time_stamp == dt.datetime(2021, 8, 17, 11, 32, 5)
    assert rows[3].time_stamp is None
    assert [r.metric for r in rows] == [1.37, 2.05, None, None]


def test_typed_fragment_reads_either_spelling(envelopes):
    frag = [r for r in env.typed_fragments(envelopes).collect() if r.kafka_offset == 1]
    assert len(frag) == 1
    f = frag[0]
    assert (f.step, f.start_epoch, f.end_epoch, f.comparison) == (30, 5, 1, 7)
    assert f.endpoint == " 10.0.0.1 " and f.n_values == 4 and f.n_bad_values == 2


def test_local_time_ignores_session_zone(spark, envelopes):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        first = min(pts.flatten_points(envelopes).collect(), key=lambda r: r.point_pos)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert first.time_stamp == dt.datetime(2021, 8, 17, 10, 47, 30)


def test_unusable_messages_are_those_that_are_not_ok(envelopes):
    found = env.unusable(env.with_decoded(envelopes)).collect()
    assert sorted((r.kafka_offset, r.status, r.payload) for r in found) == sorted(
        (offset, status, payload) for (offset, _, _, _, payload), status in
        zip(ROWS[2:5], [env.MALFORMED, env.NULL_DAT, env.EMPTY_DAT]))
