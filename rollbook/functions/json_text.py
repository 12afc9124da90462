"""Serialize text values as members of a pretty-printed JSON object.

Spark's JSON functions accept trailing text, sort keys and reject duplicate keys, so they can
neither validate a whole file nor reproduce it faithfully. Indentation can inflate the input by
a factor of thousands, so results are returned in Arrow batches bounded by byte size.
"""

import json
import re
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 16 << 20
# Maximum size in bytes of a single value in both Spark and Arrow.
_LARGEST_VALUE = (1 << 31) - 64
_WHITESPACE = re.compile(r"[ \t\n\r]*")


def with_json_object(rows: DataFrame, keys: str, texts: str) -> DataFrame:
    """Replace the parallel array columns `keys` and `texts` with a `json` object column.

    Each text is parsed as JSON, falling back to a plain string. A duplicate key keeps its first
    position and last value. The result is null if `keys` is null or the object exceeds the
    maximum value size.
    """

    def serialize(names: list[str], values: list[str]) -> list[str | None]:
        members, total_bytes = dict(zip(names, values)), 0
        # Measure the output first, and serialize it again only if it was too large to buffer.
        buffer = []
        for chunk in _iter_object_chunks(members):
            total_bytes += len(chunk)
            if total_bytes > _LARGEST_VALUE:
                return [None]
            if total_bytes <= PART_BYTES:
                buffer.append(chunk)
        return [
            "".join(
                buffer if total_bytes <= PART_BYTES else _iter_object_chunks(members)
            )
        ]

    return _explode_json_chunks(rows, keys, texts, serialize).drop("part_no")


def with_json_member_chunks(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Serialize a JSON member of any size as one row per chunk (zero-based `part_no`, `json`).

    A null `key` or `text` produces a single null chunk.
    """
    return _explode_json_chunks(rows, key, text, _iter_member_chunks)


def _explode_json_chunks(
    rows: DataFrame, key: str, text: str, serialize: Callable[..., Iterable[str | None]]
) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns([key, text])
            buffer = []
            buffer_bytes = 0
            for row_index, pair in enumerate(
                zip(batch[key].to_pylist(), batch[text].to_pylist())
            ):
                for part_no, chunk in enumerate(
                    [None] if None in pair else serialize(*pair)
                ):
                    if buffer and buffer_bytes + len(chunk or "") > PART_BYTES:
                        yield _append_json_chunks(passthrough, buffer)
                        buffer, buffer_bytes = [], 0
                    buffer.append((row_index, part_no, chunk))
                    buffer_bytes += len(chunk or "")
            if buffer:
                yield _append_json_chunks(passthrough, buffer)

    new_columns = {
        "part_no": F.lit(None).cast("int"),
        "json": F.lit(None).cast("string"),
    }
    return rows.mapInArrow(
        explode_batches, rows.drop(key, text).withColumns(new_columns).schema
    )


def _append_json_chunks(
    batch: pa.RecordBatch, chunks: list[tuple[int, int, str | None]]
) -> pa.RecordBatch:
    row_indices, part_nos, texts = zip(*chunks)
    rows = batch.take(list(row_indices)).append_column(
        "part_no", pa.array(part_nos, pa.int32())
    )
    return rows.append_column("json", pa.array(texts, pa.string()))


def _iter_object_chunks(members: dict[str, str]) -> Iterator[str]:
    for index, member in enumerate(members.items()):
        yield ",\n" if index else "{\n"
        yield from _iter_member_chunks(*member)
    yield "\n}"


def _iter_member_chunks(key: str, text: str) -> Iterator[str]:
    """Yield one serialized, indented object member in chunks of roughly `PART_BYTES`."""
    original_digit_limit = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)
    try:
        buffer, buffer_bytes = [f"  {json.dumps(key)}: "], 0
        for fragment in _iter_indented_json(_parse_json_or_text(text)):
            if buffer_bytes >= PART_BYTES:
                yield "".join(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(fragment)
            buffer_bytes += len(fragment)
        yield "".join(buffer)
    finally:
        sys.set_int_max_str_digits(original_digit_limit)


def _parse_json_or_text(text: str) -> object:
    try:
        try:
            return json.loads(text)
        except RecursionError:
            return _loads_iterative(text)
    except ValueError:
        return text


def _loads_iterative(text: str) -> object:
    """Parse JSON like `json.loads`, using an explicit stack instead of recursion."""
    decode_scalar, pos = json.JSONDecoder().raw_decode, 0

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        found = text.startswith(token, pos)
        pos += found * len(token)
        return found

    def require(condition: bool) -> None:
        if not condition:
            raise ValueError(f"not JSON at character {pos}")

    result: list = []
    stack: list = [result]
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            require(consume('"'))
            key, pos = decode_scalar(text, pos - 1)
            require(consume(":"))
        if is_container := consume("[") or consume("{"):
            stack.append(value := [] if text[pos - 1] == "[" else {})
        else:
            value, pos = decode_scalar(text, pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)

        depth = len(stack)
        while len(stack) > 1 and consume("}" if isinstance(stack[-1], dict) else "]"):
            stack.pop()
        if len(stack) == 1:
            require(consume("") and pos == len(text))
            return result[0]
        require((is_container and len(stack) == depth) or consume(","))


def _iter_indented_json(member: object) -> Iterator[str]:
    """Yield `json.dumps(member, indent=2)` in fragments, nested one level, without recursion."""

    def iter_entries(
        container: list | dict, depth: int
    ) -> Iterator[tuple[str, object]]:
        is_object = isinstance(container, dict)
        for index, entry in enumerate(container):
            key_prefix, value = (
                (f"{json.dumps(entry)}: ", container[entry])
                if is_object
                else ("", entry)
            )
            yield f"{',' if index else ''}\n{'  ' * depth}{key_prefix}", value

    stack = [(iter([("", member)]), "")]
    while stack:
        prefix, value = next(stack[-1][0], (None, None))
        if prefix is None:
            if closing := stack.pop()[1]:
                yield f"\n{'  ' * len(stack)}{closing}"
        elif value and isinstance(value, (list, dict)):
            opening, closing = "{}" if isinstance(value, dict) else "[]"
            yield prefix + opening
            stack.append((iter_entries(value, len(stack) + 1), closing))
        else:
            yield prefix + json.dumps(value)
