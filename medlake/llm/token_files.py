"""Token ids in flat binary files with 64-bit document offsets, written and memory-mapped in parallel.

A folder of token files holds, for each shard k of the corpus in order of doc_id:

* ``k.ids``: token ids, unsigned little-endian integers of 2 or 4 bytes;
* ``k.offsets``: for each document its first id's position in the shard, and the
  shard's end; 64-bit little-endian;
* ``k.documents``: doc_ids, 64-bit; the smallest 64-bit integer stands for null;

and ``shards.parquet`` with each shard's counts and ``base``, the number of ids
in the shards before it.  A document starts at base + offset in the whole corpus.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


NO_ID = np.iinfo("<i8").min
#: Distinct words whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED_WORDS = 400_000
TEXTS_AT_ONCE = 256


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text and write it with ``end_id`` after it, in order of doc_id.

    ``folder`` must be new and lie in storage that all executors share.
    ``tokenizer_file`` is a tokenizers JSON file, readable on every executor,
    whose tokens never span white space.  A null or empty text is its end id
    alone.  Null doc_ids come first; rows of one doc_id are in order of text.
    Other columns are ignored.  An empty table gives a folder without documents.

    A task writes under a name of its own and renames when done, so one that is
    lost and run again leaves the same files.
    """
    width = _id_width(tokenizer_file, end_id)
    ordered = docs.select("doc_id", "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
    ordered = ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), F.col("text").asc_nulls_first())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        shard, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        encode = _encoder(tokenizer_file, width, end_id)
        lengths: list[int] = []
        ids: list[np.ndarray] = []
        with store.open_output_stream(f"{root}/{own}") as out:
            for batch in batches:
                ids.append(batch.doc_id.fillna(NO_ID).astype("int64").to_numpy() if batch.doc_id.hasnans else batch.doc_id.to_numpy("int64"))
                for start in range(0, len(batch), TEXTS_AT_ONCE):
                    for encoded in encode(batch.text.iloc[start : start + TEXTS_AT_ONCE]):
                        lengths.append(len(encoded) // width)
                        out.write(encoded)
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype="<i8")]).astype("<i8")
        if lengths:
            store.move(f"{root}/{own}", f"{root}/{shard}.ids")
            for name, values in (("offsets", offsets), ("documents", np.concatenate(ids).astype("<i8"))):
                with store.open_output_stream(f"{root}/{own}") as out:
                    out.write(values.tobytes())
                store.move(f"{root}/{own}", f"{root}/{shard}.{name}")
            yield pd.DataFrame({"shard": [shard], "width": [width], "n_documents": [len(lengths)], "n_ids": [int(offsets[-1])]})
        else:
            store.delete_file(f"{root}/{own}")

    counts = ordered.mapInPandas(write, "shard int, width int, n_documents long, n_ids long")
    counts.write.parquet(f"{folder}/counts.parquet")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    counts = docs.sparkSession.read.parquet(f"{folder}/counts.parquet")
    counts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).write.parquet(f"{folder}/shards.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as its files hold it.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids_crc32`` (of the ids as 32-bit little-endian
    integers).
    """
    shards = spark.read.parquet(f"{folder}/shards.parquet")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch.itertuples():
                ids, offsets, documents = open_shard(folder, shard.shard, shard.width)
                sums = [
                    zlib.crc32(ids[start:end].astype("<u4").tobytes()) for start, end in zip(offsets[:-1], offsets[1:], strict=True)
                ]
                yield pd.DataFrame({
                    "doc_id": pd.array(documents, dtype="Int64").copy() if NO_ID not in documents else pd.array([None if x == NO_ID else x for x in documents], dtype="Int64"),
                    "start": shard.base + offsets[:-1], "n_tokens": np.diff(offsets), "ids_crc32": np.array(sums, dtype="int64"),
                })

    spread = shards.repartition(max(1, shards.count()), "shard")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def open_shard(folder: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and doc_ids of one shard, memory-mapped where the folder is mounted."""
    store, root = fs.FileSystem.from_uri(folder)

    def load(name: str, kind: str) -> np.ndarray:
        path = f"{root}/{shard}.{name}"
        file = pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
        return np.frombuffer(file.read_buffer(), dtype=kind)

    return load("ids", f"<u{width}"), load("offsets", "<i8"), load("documents", "<i8")


def _id_width(tokenizer_file: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 2**16 else 4


def _encoder(tokenizer_file: str, width: int, end_id: int):
    """A function from texts to their ids as bytes.

    No token spans white space, so each distinct word is encoded once and remembered.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    latin_parts, encode_part = _latin_parts(tokenizer_file), tokenizer.model.tokenize

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if width == 2 else 'I'}", *ids)

    class Parts(dict):
        def __missing__(self, part: str) -> bytes:
            self[part] = ids = packed([token.id for token in encode_part(part)])
            return ids

    class Words(dict):
        def __missing__(self, word: str) -> bytes:
            parts = latin_parts(word)
            if parts is None:
                ids = packed(tokenizer.encode(word, add_special_tokens=False).ids)
            else:
                ids = b"".join(map(of_part, parts))
            self[word] = ids
            return ids

    known_parts, known = Parts(), Words()
    of_part, of_word, end = known_parts.__getitem__, known.__getitem__, packed([end_id])

    def pieces(text: str | None) -> list[str]:
        # split() also drops four control characters that tokenizers do not take for white space
        return [] if not text else text.split(" ") if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def encode(texts: pd.Series) -> Iterator[bytes]:
        if len(known) > REMEMBERED_WORDS:
            known.clear()
            known_parts.clear()
        for text in texts:
            yield b"".join(map(of_word, pieces(text))) + end

    return encode


def _latin_parts(tokenizer_file: str) -> Callable[[str], list[str] | None]:
    """A function from a word to the parts that the tokenizer's model encodes one by one.

    Cutting words takes a tokenizer longer than encoding them, and most words differ
    only in case and punctuation.  Where the file names one pattern for the cuts, it is
    applied here to words of printable Latin-1, which mean the same to every regular
    expression engine.  The function returns None for all others: those are left to
    the tokenizer as a whole, and so are words with an added token in them.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)

    def steps(name: str, items: str) -> list[dict]:
        step = spec.get(name) or {}
        return step[items] if step.get("type") == "Sequence" else [step]

    normalizers, cuts = steps("normalizer", "normalizers"), steps("pre_tokenizer", "pretokenizers")
    blanks = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}  # words have none
    by_pattern = (
        all(step.get("type") in ("NFC", "Lowercase") or step == blanks for step in normalizers)
        and [step.get("type") for step in cuts] == ["Split", "ByteLevel"]
        and cuts[0]["behavior"] == "Removed" and cuts[0]["invert"]
        and "Regex" in cuts[0]["pattern"] and not regex.compile(cuts[0]["pattern"]["Regex"]).groups
        and not cuts[1]["add_prefix_space"] and not cuts[1]["use_regex"]
    )
    if not by_pattern:
        return lambda word: None
    find = regex.compile(cuts[0]["pattern"]["Regex"]).findall
    lower = any(step["type"] == "Lowercase" for step in normalizers)
    to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    as_bytes = {code: to_bytes(chr(code))[0][0] for code in range(0x80, 0x100)}
    added = re.compile("|".join(re.escape(token["content"]) for token in spec["added_tokens"]) or "(?!)", re.IGNORECASE)

    def parts(word: str) -> list[str] | None:
        plain = word.isascii()
        if not (plain or max(word) <= "\xff") or not word.isprintable() or added.search(word):
            return None
        found = find(word.lower() if lower else word)
        return found if plain else [part.translate(as_bytes) for part in found]

    return parts
