"""Which fields events carry, to notice a source that changed its format."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import events as E

KINDS = {str: "string", float: "number", bool: "boolean", type(None): "null", dict: "object", list: "array"}
FOUND = "type string, path string, kind string, records long, first_seen long, last_seen long"


def paths_and_kinds(text: str) -> set[tuple[str, str]]:
    """The path and kind of every value inside a JSON object, such as ``commits[].sha`` and ``string``."""
    found, open_values = set(), [("", json.loads(text, parse_int=float))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, dict):
            inner = [(f"{path}{name}", v) for name, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for inner_path, v in inner:
            found.add((inner_path, KINDS[type(v)]))
            if isinstance(v, dict):
                open_values.append((f"{inner_path}.", v))
            elif isinstance(v, list):
                open_values.append((inner_path, v))
    return found


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts for each batch of records, so that few rows are shuffled."""
    for batch in batches:
        seen: dict[tuple, list[int]] = {}
        for kind_of_event, at, text in zip(batch["type"], batch["at"], batch["body"]):
            for path, kind in paths_and_kinds(text):
                entry = seen.setdefault((kind_of_event, path, kind), [0, at, at])
                entry[:] = entry[0] + 1, min(entry[1], at), max(entry[2], at)
        yield pd.DataFrame([(*key, *entry) for key, entry in seen.items()], columns=[c.split()[0] for c in FOUND.split(", ")])


def field_drift(records: DataFrame) -> DataFrame:
    """The fields of each event type at any depth: of which kind, in how many records, and since when.

    Member names are joined by dots, and ``[]`` stands for the elements of an array.  A field that
    changes its kind has a row for each kind.  Records whose value is no JSON object are left out;
    redelivered ones count again.
    """
    bodies = E.parse_records(records, (("body", "$", "string"),)).where("not bad")
    found = bodies.select("type", F.unix_micros("timestamp").alias("at"), "body").mapInPandas(_count_fields, FOUND)
    return found.groupBy("type", "path", "kind").agg(
        F.sum("records").alias("records"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    )
