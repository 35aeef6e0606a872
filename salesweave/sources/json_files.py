"""Parse raw JSON array files into records using Arrow batches.

``from_json`` would normalize numbers (``1.50`` to ``1.5``, long ones via a double) and accept
trailing text after the array, but bronze must preserve source values. Each task therefore parses
its files with the standard library's decoder.
"""

import json
import re
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PARSED_SCHEMA = "struct<rejection: string, records: array<array<string>>, extra_fields: array<string>>"
_PARSED_ARROW_TYPE = pa.struct(
    [
        ("rejection", pa.string()),
        ("records", pa.list_(pa.list_(pa.string()))),
        ("extra_fields", pa.list_(pa.string())),
    ]
)
_SURROGATE_PATTERN = re.compile(r"[\ud800-\udfff]")
_BYTES_AT_ONCE = 256 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 1024**2


@contextmanager
def small_file_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about 1 MB for jobs and streams started by this thread.

    Spark defaults to 10,000 rows or 64 MB, and a Python worker uses several times the batch size in
    memory. Larger files are not split. Other threads are unaffected, and a session-level limit
    takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, str(_MAX_BATCH_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)


def parse_json_files(files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace each file's ``content`` with ``rejection``, ``records`` and ``extra_fields``.

    ``records`` holds the values of ``fields`` for each object. A rejected file has a reason in
    ``rejection`` and nulls in the other two columns. When parsing whole files, run the job within
    ``small_file_batches``.
    """

    @arrow_udf(_PARSED_SCHEMA)
    def parse_contents(contents: pa.Array) -> pa.Array:
        return _parse_batch(contents, fields)

    other_columns = [name for name in files.columns if name != "content"]
    return files.withColumn("_parsed", parse_contents("content")).select(
        *other_columns, "_parsed.*"
    )


class _RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def _parse_batch(contents: pa.Array, fields: Sequence[str]) -> pa.Array:
    """Parse files in small chunks, since Python objects use far more memory than the raw text."""
    sizes = pc.binary_length(contents).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // _BYTES_AT_ONCE)) + 1
    chunks = (
        contents[start:stop]
        for start, stop in pairwise([0, *boundaries, len(contents)])
    )
    decoder = json.JSONDecoder(
        parse_int=_RawJsonNumber,
        parse_float=_RawJsonNumber,
        parse_constant=_reject_json_constant,
    )
    text_chunks = (chunk.to_numpy(zero_copy_only=False) for chunk in chunks)
    parsed_chunks = (
        [_parse_json_content(text, fields, decoder) for text in chunk]
        for chunk in text_chunks
    )
    return pa.concat_arrays(
        [pa.array(chunk, _PARSED_ARROW_TYPE) for chunk in parsed_chunks]
    )


def _parse_json_content(
    content: str | None, fields: Sequence[str], decoder: json.JSONDecoder
) -> dict:
    if not content:
        return {"rejection": "the file is empty"}
    try:
        # Both reject a byte order mark, but only ``loads`` mentions it in the error message.
        items = (
            json.loads(content) if content[0] == "\ufeff" else decoder.decode(content)
        )
        if not isinstance(items, list) or not all(
            isinstance(item, dict) for item in items
        ):
            return {"rejection": "the file is not an array of objects"}
        return {
            "records": [
                [_field_to_text(item.get(name)) for name in fields] for item in items
            ],
            "extra_fields": sorted(
                map(_field_to_text, set().union(*items).difference(fields))
            ),
        }
    except (ValueError, RecursionError) as error:
        return {"rejection": f"the file is not valid JSON: {error}"}


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is no JSON value")


def _field_to_text(value: object) -> str | None:
    if value is None:
        return None
    text = value if isinstance(value, str) else _serialize_json(value)
    return text if text.isascii() else _SURROGATE_PATTERN.sub("\ufffd", text)


def _serialize_json(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_serialize_json(k)}:{_serialize_json(v)}" for k, v in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    return (
        value
        if isinstance(value, _RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )
