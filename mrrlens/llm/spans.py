"""Spans found in texts: scanning whole texts in Arrow batches, and digests of the result."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, first code point, code point after the last)
Span = tuple[str, int, int]
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


def scan_texts(documents: DataFrame, make_scanner: Callable[[], Callable[[list[str]], list[list[Span]]]],
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of every text, as (id, spans); NULL counts as an empty text.

    ``make_scanner`` runs once per task and returns a function from texts to their spans.
    """
    kind = documents.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = make_scanner()
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = scanner([text or "" for text in batch.column(1).to_pylist()])
            yield pa.record_batch([batch.column(0), pa.array(found, spans)], names=[id_column, "spans"])

    return documents.select(id_column, text_column).mapInArrow(scan, f"`{id_column}` {kind}, spans {SPANS_TYPE}")


def joined(spans: Column, kinds: Sequence[str], by_kind: bool) -> Column:
    """``kind:start:end`` of spans, comma-joined, by kind as listed and start, or by start and kind."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
    keyed = lambda s: F.struct(*((rank(s), s["start"]) if by_kind else (s["start"], rank(s))), s["end"], s["kind"])
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(F.transform(spans, keyed)), text), ",")


def of_kind(spans: Column, *kinds: str) -> Column:
    """Only the spans of the given kinds."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))
