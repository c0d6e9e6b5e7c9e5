"""Exact token counts of whole texts, huge ones in overlapping chunks.

A chunk can start in the middle of a word, so its first tokens may be wrong, and so may its last.
Neighbouring chunks therefore overlap.  Inside the overlap both know where pieces of the split
pattern begin; from a beginning that both share on, the later chunk splits like the whole text,
because the pattern only looks at what follows.  The count goes over from one chunk to the next
at such a place.  Where an overlap has none (one endless word), it is doubled.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from fluxcast.llm.shingles import text_blocks
from fluxcast.llm.tables import read

#: Characters of a chunk, and by how many two chunks overlap at first.
CHUNK_CHARS = 100_000
OVERLAP_CHARS = 2_000
#: Characters after a piece that can still change where it ends: a contraction needs two.
LOOK_AHEAD = 2


def _beginnings(encoding) -> dict[int, int]:
    """Character offset of each piece of the split pattern, with the number of tokens before it."""
    found, last = {}, None
    for k, (word, (start, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != last:
            found[start] = k
            last = word
    return found


def count_in_chunks(tokenizer: Tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, with at most a chunk and its overlap encoded at a time.

    The tokenizer must split texts by a pattern that looks ahead only, as byte-level ones do.
    """
    margin = LOOK_AHEAD + max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    overlap = max(overlap, margin + 1)

    def encode(start, end):
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        return len(encoding), _beginnings(encoding)

    total, start, skipped = 0, 0, 0
    size, pieces = encode(0, chunk + overlap)
    end = chunk + overlap
    while end < len(text):
        after = end - overlap
        next_end = after + chunk + overlap
        next_size, next_pieces = encode(after, next_end)
        common = [p for p in next_pieces if 0 < p <= overlap - margin and p + after - start in pieces]
        if common:
            place = common[-1]
            total += pieces[place + after - start] - skipped
            size, pieces, start, end, skipped = next_size, next_pieces, after, next_end, next_pieces[place]
        else:
            end += overlap
            overlap *= 2
            size, pieces = encode(start, end)
    return total + size - skipped


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``tokenizer_path`` names a byte-level vocabulary file (.json), read once and sent to all
    executors.  Tokens are those of the library for the whole text, without added special tokens.
    A null text counts as empty: no bytes, no tokens.  Repeated rows stay; other columns are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(vocabulary.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in text_blocks(batches, "text", 1 << 20):
            texts = pc.fill_null(batch["text"], "")
            values = texts.to_pylist()
            counts = [0 if len(x) <= CHUNK_CHARS else count_in_chunks(tokenizer, x) for x in values]
            short = [k for k, x in enumerate(values) if len(x) <= CHUNK_CHARS]
            for k, found in zip(short, tokenizer.encode_batch_fast([values[k] for k in short], add_special_tokens=False)):
                counts[k] = len(found)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64()),
                 pa.array([n > limit for n in counts])], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document; the vocabulary lies in ``$TOKENIZER_DIR``."""
    return count_tokens(read(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
