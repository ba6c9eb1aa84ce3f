"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Tokenizers keep a text's whole merge state in memory, so a text of many megabytes can cost
gigabytes. Texts over ``CHUNK`` characters are therefore encoded in chunks that overlap.
Two neighbouring chunks are spliced at a boundary that both found and that is proven
stable: a single space between two ASCII letters or digits. No piece of the vocabulary
holds a space after another character, so no merge can cross such a place, and what stands
before it cannot change what comes after. Where an overlap has no such boundary (text
without spaces), it is widened, at last to the end of the text.

Defined results: a null or empty text has 0 bytes and 0 tokens. Spellings of special
tokens inside a text are encoded as the tokenizer does by default.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.text_arrays import slices
from tabscore.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
LIMIT = 4096
CHUNK, OVERLAP = 65_536, 512
_STABLE = re.compile(rb"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
_SPACE = "▁"  # how pieces spell a space


class ChunkCounter:
    """Counts tokens with a SentencePiece model, chunk by chunk where a text is long."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        # The proof of a stable boundary; a model with pieces across spaces has none.
        self.splices = not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)

    def _begins(self, text: bytes, start: int, stop: int) -> list[int]:
        """Where the tokens of ``text[start:stop]`` begin, as places in ``text``."""
        found = self.model.encode(text[start:stop].decode(), return_type="proto", num_threads=1)
        return [start + piece.begin for piece in found.pieces]

    def long(self, text: bytes) -> int:
        """Tokens of a text over the chunk size."""
        total, start, cut = 0, 0, 0  # tokens of the current chunk count from place cut on
        stop = _whole(text, self.chunk)
        begins = self._begins(text, start, stop)
        overlap = self.overlap
        while stop < len(text):
            # The next chunk starts inside this one; look for a boundary that both have.
            begin = _whole(text, max(cut, stop - overlap))
            if begin > cut:
                end = _whole(text, begin + self.chunk + overlap)
                after = self._begins(text, begin, end)
                common = set(begins).intersection(after) if self.splices else ()
                splice = next((m.start() for m in _STABLE.finditer(text, begin + 1, stop)
                               if m.start() in common), None)
                if splice is None:
                    overlap *= 2
                    continue
                total += sum(cut <= b < splice for b in begins)
                start, stop, cut, begins = begin, end, splice, after
            else:  # nothing to hold on to since the last splice: lengthen this chunk
                stop = _whole(text, cut + 2 * (stop - cut))
                begins = self._begins(text, start, stop)
            overlap = self.overlap
        return total + sum(b >= cut for b in begins)

    def count(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= self.chunk]
        counts = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(counts) if len(t) <= self.chunk else self.long(t.encode()) for t in texts]


def _whole(text: bytes, place: int) -> int:
    """``place``, or the start of the character that it would cut."""
    while 0 < place < len(text) and text[place] & 0xC0 == 0x80:
        place -= 1
    return min(place, len(text))


_made: dict[tuple, ChunkCounter] = {}


def _counter(model: bytes, chunk: int, overlap: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (hash(model), chunk, overlap)
        if key not in _made:  # once in each Python worker
            _made.clear()
            _made[key] = ChunkCounter(model, chunk, overlap)
        for batch in slices(batches, "text", 1 << 19):
            texts = pc.fill_null(batch.column("text"), "")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(_made[key].count(texts.to_pylist()), pa.int64())], ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(df: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = LIMIT, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    The model file is read once, where the job is started, and travels with the tasks.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    schema = f"id {df.schema[id_col].dataType.simpleString()}, n_bytes bigint, n_tokens bigint"
    counted = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _counter(model, chunk, overlap), schema)
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Token counts of every row of ``documents``.

    The model file is taken from the folder in the environment variable TOKENIZER_DIR.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return count_tokens(read_table(spark, table_dir, "documents"), model)
