"""Parse files that contain a single JSON array of objects, preserving the raw values.

Spark's JSON functions cannot do this: they ignore trailing content after the array and normalize
numbers (2.50 to 2.5, 1e400 to Infinity). A value with a type mismatch must be rescued verbatim.
"""

from __future__ import annotations

import codecs
import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice, repeat
from operator import is_

import numpy as np
import pyarrow as pa

_RECORDS_PER_RUN = 1000
_RUNS_PER_BATCH = 100


@dataclass(frozen=True)
class ArrayParser:
    """Parses each file once. During parsing, numbers are held as the bytes of their source text."""

    encoding: str = "utf-8"
    allow_control_characters: bool = False
    allow_non_finite_numbers: bool = False

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Parse each file's `content` into runs: groups of records with the same `names`.

        A run holds its records' `source_rows` and their flattened `texts` and `quoted` arrays.
        A file with no records produces one empty run.
        """
        for batch in batches:
            file_metadata = batch.drop_columns("content")
            parsed = (self.objects(content.as_py()) for content in batch["content"])
            runs = (
                (i, objects is not None, run)
                for i, objects in enumerate(parsed)
                for run in _group_into_runs(objects)
            )
            while chunk := list(islice(runs, _RUNS_PER_BATCH)):
                file_indices, readable, records = map(list, zip(*chunk))
                columns = dict(
                    zip(
                        file_metadata.column_names,
                        file_metadata.take(file_indices).columns,
                    )
                )
                yield pa.record_batch(
                    {**columns, "readable": readable, **_build_field_arrays(records)}
                )

    def objects(self, content: bytes) -> list[dict] | None:
        """Return the objects in a file, or None if it is not one complete array of objects."""
        try:
            # Ignore an incomplete trailing character, such as a one-byte line feed after UTF-16 text.
            text = codecs.getincrementaldecoder(self.encoding)("replace").decode(
                content
            )
            value = json.loads(
                text.removeprefix("\N{BYTE ORDER MARK}"),
                parse_int=str.encode,
                parse_float=str.encode,
                parse_constant=(
                    str.encode if self.allow_non_finite_numbers else _reject_constant
                ),
                strict=not self.allow_control_characters,
            )
        except (ValueError, RecursionError):
            return None
        return (
            value
            if isinstance(value, list) and set(map(type, value)) <= {dict}
            else None
        )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _group_into_runs(objects: list[dict] | None) -> Iterator[dict[int, dict]]:
    """Yield bounded groups of records with the same field names in the same order, keyed by row number."""
    if not objects:
        yield {}
        return
    for start in range(0, len(objects), _RECORDS_PER_RUN):
        runs_by_fields = defaultdict(dict)
        for row_number, record in enumerate(
            objects[start : start + _RECORDS_PER_RUN], start + 1
        ):
            runs_by_fields[tuple(record)][row_number] = record
        yield from runs_by_fields.values()


def _build_field_arrays(runs: list[dict[int, dict]]) -> dict[str, pa.Array]:
    field_names = [list(next(iter(run.values()), ())) for run in runs]
    record_counts = np.array(list(map(len, runs)))
    field_counts = np.array(list(map(len, field_names)))
    values = list(
        chain.from_iterable(record.values() for run in runs for record in run.values())
    )
    value_types = list(map(type, values))
    quoted = np.fromiter(map(is_, value_types, repeat(str)), bool, len(value_types))
    if not {bool, list, dict}.isdisjoint(value_types):
        values = [
            _serialize_json(value) if isinstance(value, (bool, list, dict)) else value
            for value in values
        ]
    flattened = {
        "names": (
            field_counts,
            _to_string_array(list(chain.from_iterable(field_names))),
        ),
        "source_rows": (record_counts, pa.array(chain.from_iterable(runs), pa.int64())),
        "texts": (record_counts * field_counts, _to_string_array(values)),
        "quoted": (record_counts * field_counts, quoted),
    }
    return {
        name: pa.ListArray.from_arrays(np.cumsum([0, *sizes]), items)
        for name, (sizes, items) in flattened.items()
    }


def _to_string_array(values: list[str | bytes | None]) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return _to_string_array(
            [
                value.encode(errors="replace") if isinstance(value, str) else value
                for value in values
            ]
        )


def _serialize_json(value: object) -> bytes:
    """Serialize to compact JSON, keeping numbers verbatim. Iterative, because input can be nested arbitrarily deep."""
    tokens, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            stack += reversed(
                [b"[", *[part for item in value for part in (b",", item)][1:], b"]"]
            )
        elif isinstance(value, dict):
            members = [
                part
                for name, item in value.items()
                for part in (b",", name, b":", item)
            ]
            stack += reversed([b"{", *members[1:], b"}"])
        elif isinstance(value, bytes):
            tokens.append(value)
        else:
            tokens.append(
                json.dumps(value, ensure_ascii=False).encode(errors="replace")
            )
    return b"".join(tokens)
