"""Fill-in-the-middle: a document cut in three, with its middle moved to the end.

Cuts are found in UTF-8 bytes and told in characters. Only characters of more
than one byte are recorded, by their positions and excess bytes; everything
between them is plain arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.common import slices, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class WideCharacters:
    """Turns character positions of UTF-8 text into byte positions, and back."""

    def __init__(self, data: np.ndarray):
        self.starts = np.flatnonzero(data >= 0xC0)
        lead = data[self.starts]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.places = self.starts - self.excess[:-1]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        return places + self.excess[np.searchsorted(self.places, places)]

    def to_characters(self, offsets: np.ndarray) -> np.ndarray:
        return offsets - self.excess[np.searchsorted(self.starts, offsets)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets where each starts, with the end of the last."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def line_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of lines of each text, and the byte positions after ``draw % (lines + 1)`` of them.

    A line ends after its line feed, or with the text. ``draws`` has one row for each text.
    """
    ends = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(ends, offsets, side="right")
    feeds = np.diff(before)
    starts, stops = offsets[:-1], offsets[1:]
    filled = stops > starts
    unfinished = np.zeros(len(starts), bool)
    unfinished[filled] = data[stops[filled] - 1] != 10
    lines = feeds + unfinished
    taken = draws % (lines + 1)[:, None]
    at = np.append(ends, 0)[np.minimum(before[:-1, None] + taken - 1, len(ends))]
    return lines, np.where(taken == 0, starts[:, None], np.where(taken > feeds[:, None], stops[:, None], at))


def moved_middles(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each document cut at two line ends, with its middle last.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first, for
    ``suffix_first`` percent of the documents) or ``plain``: text left as it
    is, because it is empty or null, holds one of the marks, or isn't among
    the ``share`` percent to be cut. Cuts and form follow from the seed and
    the key alone, so repeated rows give equal results. ``lines`` counts the
    text's lines; ``prefix_chars`` and ``middle_chars`` are null for ``plain``.
    An empty table gives no rows, and other columns play no part.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (draw(2) % 100 >= share)
    drawn = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), digest.alias("digest")).select(
        "key", F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
        draw(0).alias("first"), draw(1).alias("second"), "text",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1024):
            if not batch.num_rows:
                continue
            keys, forms, first, second, texts = batch.columns
            data, offsets = text_bytes(texts.cast(pa.string()))
            lines, cuts = line_cuts(data, offsets, np.stack([first.to_numpy(), second.to_numpy()], axis=1))
            cuts.sort(axis=1)
            wide = WideCharacters(data)
            places = wide.to_characters(np.column_stack([offsets[:-1], cuts]))
            whole = data.tobytes()
            outputs = []
            for form, start, (low, high), stop in zip(forms.to_pylist(), offsets, cuts, offsets[1:]):
                prefix, middle, suffix = whole[start:low], whole[low:high], whole[high:stop]
                outputs.append(
                    whole[start:stop] if form == "plain"
                    else b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle]) if form == "psm"
                    else b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])
                )
            none = np.array(forms.to_pylist()) == "plain"
            sizes = [pa.array(s, pa.int64(), mask=none) for s in np.diff(places, axis=1).T]
            yield pa.RecordBatch.from_arrays([keys, pa.array(lines, pa.int64()), forms, *sizes, pa.array(outputs, pa.binary()).cast(pa.string())], names=schema.names)

    kind = docs.schema[key].dataType
    schema = T.StructType([T.StructField("key", kind), T.StructField("lines", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType())])
    return drawn.mapInArrow(cut, schema).withColumnRenamed("key", key)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The document that an output of ``moved_middles`` was made from."""
    part = lambda whole, mark, i: F.split_part(whole, F.lit(mark), F.lit(i))
    whole, middle = F.col(output), part(F.col(output), MIDDLE, 2)
    front = part(whole, MIDDLE, 1)
    psm = F.concat(part(part(front, SUFFIX, 1), PREFIX, 2), middle, part(front, SUFFIX, 2))
    spm = F.concat(part(front, PREFIX, 2), middle, part(part(front, PREFIX, 1), SUFFIX, 2))
    return F.when(F.col(form) == "plain", whole).when(F.col(form) == "psm", psm).otherwise(spm)


def document_infills(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their middles moved, as digests of the outputs and of the texts restored from them."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved_middles(table(spark, data_dir, "documents")).select(
        "doc_id", F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(restored_text()).alias("restored_sha256"),
    )
