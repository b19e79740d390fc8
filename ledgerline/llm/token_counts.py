"""Token counts of whole texts, by a tokenizer compiled into a finite-state transducer.

A long text is cut into chunks that are worked on apart.  What a chunk does depends on the state
it is entered in, which is the unfinished word before it; so a chunk is summed up as a map from
that state to the tokens it adds and the state it leaves.  Maps compose associatively, and the
chunks of a text are folded by a prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.transducer import Transducer, compiled, read_tokenizer, words

CHUNK_CHARS = 1 << 20


@dataclass(frozen=True)
class StateMap:
    """For each unfinished word before a chunk, what the chunk does with it.

    Past the chunk's first white space the state no longer depends on it.  So ``head`` (up to
    there) completes the word, ``inner`` tokens follow, and ``tail`` is left unfinished.  A chunk
    without white space only lengthens the word: ``inner`` is None and ``head`` holds it all.
    """

    head: str
    inner: int | None
    tail: str

    def then(self, other: StateMap, transducer: Transducer) -> StateMap:
        if self.inner is None:
            return StateMap(self.head + other.head, other.inner, other.tail)
        if other.inner is None:
            return StateMap(self.head, self.inner, self.tail + other.head)
        joint = transducer.count(self.tail + other.head)
        return StateMap(self.head, self.inner + joint + other.inner, other.tail)

    def total(self, transducer: Transducer) -> int:
        """Tokens of a text that begins and ends with this map."""
        return (self.inner or 0) + transducer.count(self.head) + transducer.count(self.tail)


def state_map(chunk: str, transducer: Transducer) -> StateMap:
    """Run the transducer over one chunk."""
    pieces = words(chunk)
    if pieces == [chunk] or not chunk:
        return StateMap(chunk, None, "")
    head = pieces[0] if pieces and chunk.startswith(pieces[0]) else ""
    tail = pieces[-1] if pieces and chunk.endswith(pieces[-1]) else ""
    return StateMap(head, transducer.count(chunk[len(head):len(chunk) - len(tail)]), tail)


def _scan(maps: list[StateMap], transducer: Transducer) -> StateMap:
    """Fold neighbours in pairs, so that no step works on more than two maps."""
    while len(maps) > 1:
        pairs = [a.then(b, transducer) for a, b in zip(maps[::2], maps[1::2])]
        maps = pairs + maps[len(pairs) * 2:]
    return maps[0]


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    Counts are those of the ``tokenizers`` file at ``tokenizer_path`` without added tokens; the
    text of a special token counts as that token.  One row per input row, whatever its id; a null
    text counts as empty.  Other columns are not read.
    """
    definition = read_tokenizer(tokenizer_path)

    def count_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(*definition)
        for batch in batches:
            counts = [transducer.count(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(*definition)
        for batch in batches:
            maps = [state_map(text.as_py(), transducer) for text in batch["chunk"]]
            yield pa.RecordBatch.from_arrays(
                [batch["content"], batch["place"], pa.array([m.head for m in maps], pa.string()),
                 pa.array([m.inner for m in maps], pa.int64()), pa.array([m.tail for m in maps], pa.string())],
                ["content", "place", "head", "inner", "tail"])

    def fold(table: pa.Table) -> pa.Table:
        transducer = compiled(*definition)
        rows = sorted(table.to_pylist(), key=lambda r: r["place"])
        whole = _scan([StateMap(r["head"], r["inner"], r["tail"]) for r in rows], transducer)
        return pa.table({"content": [rows[0]["content"]], "n_tokens": [whole.total(transducer)]})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    is_long = F.col("n_bytes") > chunk_chars
    short = texts.where(~is_long).mapInArrow(count_whole, f"doc_id {id_type}, n_bytes long, n_tokens long")

    # Equal long texts are counted once, by their content, which also tells rows with one id apart.
    long_texts = texts.where(is_long).withColumn("content", F.sha2("text", 256))
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    maps = (long_texts.select("content", F.posexplode(pieces).alias("place", "chunk"))
            .mapInArrow(map_chunks, "content string, place int, head string, inner long, tail string")
            .dropDuplicates(["content", "place"]))
    totals = maps.groupBy("content").applyInArrow(fold, "content string, n_tokens long")
    return short.unionByName(long_texts.select("doc_id", "n_bytes", "content").join(totals, "content")
                             .select("doc_id", "n_bytes", "n_tokens"))
