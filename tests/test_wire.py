"""Avro encoding, schema-id framing and decoding."""

from __future__ import annotations

import json

import pytest
from builders import records
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions import avro
from tidewater.operators import events as E
from tidewater.operators import wire as W
from tidewater.schemas import RECORD

PUSH_SCHEMA = json.dumps({
    "type": "record", "name": "PushEvent", "fields": [
        {"name": "id", "type": "string"}, {"name": "type", "type": "string"},
        {"name": "created_at", "type": "string"},
        {"name": "repo", "type": {"type": "record", "name": "Repo", "fields": [{"name": "name", "type": "string"}]}},
        {"name": "payload", "type": {"type": "record", "name": "Payload", "fields": [{"name": "size", "type": "int"}]}},
    ]})
GOLDEN = "023112507573684576656E7428323032342D30312D30315430303A30303A30305A06612F7806"
EVENT = '{"id":"1","type":"PushEvent","created_at":"2024-01-01T00:00:00Z","repo":{"name":"a/x"},"payload":{"size":3}}'


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(
        [(258, "dev_events-PushEvent", 1, "PushEvent", PUSH_SCHEMA)],
        "schema_id long, subject string, version int, type string, schema_json string")


def test_golden_bytes():
    body = avro.encode_record(avro.compile_schema(PUSH_SCHEMA), avro.loads_keeping_numbers(EVENT))
    assert body.hex().upper() == GOLDEN


def test_unsupported_schema_is_rejected():
    with pytest.raises(avro.UnsupportedSchema):
        avro.compile_schema('{"type":"record","name":"r","fields":[{"name":"u","type":["null","string"]}]}')


@settings(max_examples=200, deadline=None)
@given(st.text(), st.text(), st.integers(-(2**31), 2**31 - 1))
def test_codec_round_trip(ident, repo, size):
    event = {"id": ident, "type": "PushEvent", "created_at": "t", "repo": {"name": repo}, "payload": {"size": size}}
    schema = avro.compile_schema(PUSH_SCHEMA)
    body = avro.encode_record(schema, avro.loads_keeping_numbers(json.dumps(event)))
    assert avro.decode_record(schema, body) == event
    with pytest.raises(avro.Truncated):
        avro.decode_record(schema, body[:-1])


def test_encode_frame_decode_in_spark(spark, catalog):
    values = [EVENT,
              '{"id":"2","type":"PushEvent","created_at":"c","repo":{"name":"r"},"payload":{}}',
              '{"id":"3","type":"WatchEvent"}',
              '{"id":4,"type":"PushEvent","created_at":"c","repo":{"name":"r"},"payload":{"size":2147483648}}']
    recs = records(spark, values)
    enc = W.encode_avro(E.parse_records(recs), catalog).orderBy("offset").collect()
    assert enc[0].format == "avro" and bytes(enc[0].value).hex().upper() == GOLDEN
    assert enc[1].error == "serialization_failed" and enc[1].value is None
    assert enc[2].format == "json" and json.loads(bytes(enc[2].value)) == {"id": "3", "type": "WatchEvent"}
    assert enc[3].error == "serialization_failed"
    framed = W.topic_to_framed_avro(recs, catalog).orderBy("offset").collect()
    assert bytes(framed[0].value).hex().upper() == "0000000102" + GOLDEN
    back = W.decode_framed_rows(W.topic_to_framed_avro(recs, catalog).filter("format = 'avro'"), catalog).collect()
    assert [(r.id, r.type, r.repo_name, r.size, r.reason) for r in back] == [("1", "PushEvent", "a/x", 3, None)]


def test_decode_reasons(spark, catalog):
    good = bytes.fromhex("0000000102" + GOLDEN)
    cases = [None, b"", b"{", bytes.fromhex("00000001"), bytes.fromhex("0000000999") + good[5:], good[:-3], good]
    rows = [(b"k", v, "dev_events.PushEvent", 0, i, None, 0, None) for i, v in enumerate(cases)]
    frames = spark.createDataFrame(rows, RECORD)
    got = W.decode_framed_rows(frames, catalog).orderBy("offset").collect()
    assert [r.reason for r in got] == [None, None, "bad_magic", "decode_failed", "unknown_schema",
                                       "decode_failed", None]
    assert got[2].original_hex == "7B" and got[6].original_hex is None
    assert got[4].schema_id == 2457 and got[2].schema_id is None
    assert got[6].id == "1" and got[6].size == 3 and got[6].ref is None
    ids = W.schema_by_id(frames, catalog).orderBy("offset").collect()
    assert [(r.schema_id, r.found) for r in ids] == [(2457, False), (258, True), (258, True)]


def test_schema_by_type_takes_highest_version(spark):
    cat = spark.createDataFrame(
        [(258, "s", 1, "PushEvent", PUSH_SCHEMA), (271, "s", 2, "PushEvent", PUSH_SCHEMA)],
        "schema_id long, subject string, version int, type string, schema_json string")
    ev = E.flatten_events(records(spark, ['{"id":"1","type":"PushEvent"}', '{"id":"2","type":"pushevent"}']))
    got = [r.schema_id for r in W.schema_by_type(ev, cat).orderBy("offset").collect()]
    assert got == [271, None]
