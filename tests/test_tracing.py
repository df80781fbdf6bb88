"""Header maps, header entries and trace spans."""

from __future__ import annotations

from builders import records

from tidewater.operators import events as E
from tidewater.operators import tracing as TR

TP = "00-0123456789abcdef0123456789abcdef-0123456789abcdef-01"


def test_headers_to_map_rules(spark):
    headers = [
        None,
        [],
        [("a", b"1"), None, ("b", b"3"), ("a", b"2")],
        [("a", b"\xff")],
        [(None, b"x"), ("k", None)],
    ]
    recs = records(spark, ['{"id":"1"}'] * len(headers), headers=headers)
    got = [r.headers_map for r in TR.headers_to_map(recs).orderBy("offset").collect()]
    assert got == [{}, {}, {"a": "2", "b": "3"}, {"a": None}, {"k": None}]


def test_map_round_trip(spark):
    headers = [[("a", b"1"), ("b", b"x y"), ("a", b"2")], [], [("t", "é".encode())]]
    recs = records(spark, ['{"id":"1"}'] * 3, headers=headers)
    mapped = TR.headers_to_map(recs)
    entries = TR.map_to_headers(mapped).collect()
    rebuilt: dict[int, dict] = {}
    for e in entries:
        rebuilt.setdefault(e.offset, {})[e.key] = None if e.value is None else bytes(e.value).decode()
    original = {r.offset: r.headers_map for r in mapped.collect() if r.headers_map}
    assert rebuilt == original


def test_spans(spark):
    headers = [[("traceparent", TP.encode())], [("traceparent", b"00-XYZ")], None,
               [("traceparent", TP.upper().encode())]]
    values = ['{"id":"1","type":"PushEvent","repo":{"name":"a/x"}}', '{"id":"2"}', "{bad", '{"id":"4"}']
    spans = TR.trace_spans(E.flatten_events(records(spark, values, headers=headers))).orderBy("offset").collect()
    assert (spans[0].trace_id, spans[0].parent_span_id, spans[0].trace_flags) == (
        "0123456789abcdef0123456789abcdef", "0123456789abcdef", "01")
    assert (spans[0].event_id, spans[0].event_type, spans[0].repo) == ("1", "PushEvent", "a/x")
    assert spans[1].trace_id is None and spans[2].trace_id is None and spans[3].trace_id is None
    assert spans[2].name == "process.event"


def _python_map(headers):
    """Brute force: skip null entries and keys, last duplicate wins, bad UTF-8 gives null."""
    out = {}
    for h in headers or []:
        if h is None or h[0] is None:
            continue
        key, value = h
        out.pop(key, None)
        try:
            out[key] = None if value is None else value.decode("utf-8")
        except UnicodeDecodeError:
            out[key] = None
    return out


def test_headers_to_map_property(spark):
    from hypothesis import given, settings, HealthCheck
    from hypothesis import strategies as st

    header = st.one_of(
        st.none(),
        st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "traceparent", "A"])),
                  st.one_of(st.none(), st.binary(max_size=4))),
    )

    @settings(max_examples=3, deadline=None,
              suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example,
                                     HealthCheck.too_slow, HealthCheck.data_too_large])
    @given(st.lists(st.one_of(st.none(), st.lists(header, max_size=6)), min_size=100, max_size=100))
    def check(lists):
        recs = records(spark, ['{"id":"1"}'] * len(lists), headers=lists)
        got = {r.offset: r.headers_map for r in TR.headers_to_map(recs).collect()}
        assert got == {i: _python_map(h) for i, h in enumerate(lists)}

    check()
