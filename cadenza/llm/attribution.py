"""Token counts per section of a document, from one encoding of the whole document.

Encoding sections on their own gives other counts than the model sees, as tokens may run over
their edges. Here a document is encoded once, and its tokens' byte ranges are joined with the
sections' ranges. A token that touches several sections counts for the one that holds most of
its bytes, on a tie for the earlier one. Tokens outside all sections are reported, too, so
that a document's counts always add up to its length in tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.frames import slices, texts_of
from cadenza.llm.word_encoder import word_encoder

#: The section number of tokens outside all sections.
OUTSIDE = -1


def line_sections(text: str) -> list[tuple[int, int]]:
    """Byte ranges of a text's lines, each with the line break that ends it."""
    ends, at = [], 0
    for line in text.encode().splitlines(keepends=True) if "\r" in text else text.encode().split(b"\n"):
        at += len(line) + ("\r" not in text)
        ends.append(at)
    total = len(text.encode())
    ends = [e for e in ends if e < total] + [total]
    return list(zip([0, *ends[:-1]], ends))


def paragraph_fields(fields: list[str], separator: str = "\n") -> tuple[str, list[tuple[int, int]]]:
    """One text of several fields, and the byte range of each; separators lie outside."""
    ranges, at = [], 0
    for value in fields:
        size = len(value.encode())
        ranges.append((at, at + size))
        at += size + len(separator.encode())
    return separator.join(fields), ranges


def allocate(token_ends: np.ndarray, sections: list[tuple[int, int]]) -> np.ndarray:
    """Tokens per section, with those outside all sections last.

    ``token_ends`` are the running byte ends of a text's tokens; sections are sorted and
    don't overlap, and may be empty.
    """
    counts = np.zeros(len(sections) + 1, np.int64)
    if not len(token_ends):
        return counts
    real = np.array([k for k, (s, e) in enumerate(sections) if e > s], np.int64)
    if not len(real):
        counts[-1] = len(token_ends)
        return counts
    bounds = np.array(sections, np.int64)[real]
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(bounds[:, 1], starts, "right")  # the first section that ends after the token's start
    last = np.searchsorted(bounds[:, 0], token_ends, "left") - 1  # the last that starts before its end
    whole = (first == last)
    counts[:-1][real] += np.bincount(first[whole], minlength=len(real))
    counts[-1] += (last < first).sum()
    for k in np.nonzero(last > first)[0]:
        among = bounds[first[k]:last[k] + 1]
        shared = np.minimum(among[:, 1], token_ends[k]) - np.maximum(among[:, 0], starts[k])
        counts[real[first[k] + int(shared.argmax())]] += 1
    return counts


def section_tokens(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text",
                   sections: Callable[[str], list[tuple[int, int]]] = line_sections) -> DataFrame:
    """Per document and section: ``doc_id, section`` (from 0), ``start, n_bytes, n_tokens``.

    ``sections`` maps a text to sorted byte ranges that don't overlap. Tokens outside all of
    them are in a row with section -1, if there are any. A null or empty text has one empty
    section under :func:`line_sections`. Rows that repeat an id are counted on their own.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in slices(batches):
            texts = texts_of(batch.column(1))
            rows, number, start, size, tokens = [], [], [], [], []
            for k, (value, ids) in enumerate(zip(texts, encoder.encode(texts))):
                ranges = sections(value)
                counts = allocate(np.cumsum(encoder.lengths[ids]), ranges).tolist()
                shown = len(ranges) + (counts[-1] > 0)
                rows += [k] * shown
                number += [*range(len(ranges)), OUTSIDE][:shown]
                start += [*(s for s, _ in ranges), None][:shown]
                size += [*(e - s for s, e in ranges), None][:shown]
                tokens += counts[:shown]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "section", "start", "n_bytes", "n_tokens"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        count, "doc_id long, section int, start long, n_bytes long, n_tokens long")
