"""Token files: the ids of all documents in id order, Huffman-coded in independent blocks."""

from __future__ import annotations

import gc
import os
import unicodedata
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.common import read_table, staged
from cartlens.llm.huffman import Codebook, code_lengths
from cartlens.session import ensure_work_dir

BLOCK_IDS = 1 << 19
# Words whose ids a worker remembers. When there are more, at most half of them stay.
CACHED_WORDS = 450_000

# Visible ASCII characters but letters.
_NO_LETTERS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())

BLOCKS = (
    "file int, block int, start long, n_ids long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"
)


class Places(dict):
    """Numbers words as they are first looked up, and lists the new ones."""

    def __init__(self, words: list[bytes]):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = place = len(self)
        return place


class WordEncoder:
    """Encodes texts word by word with a tokenizer whose tokens never span white space.

    The tokenizer sees a distinct word once; repeats take its ids from memory. When that is
    full, words that came up again in other texts stay, and the rest is forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.tails = self.tokenizer.model, {}
        # Whether lower-case letters reach the model as they are, so that it can be asked without the steps before it.
        letters, normal = "abcdefghijklmnopqrstuvwxyz", self.tokenizer.normalizer
        same = normal is None or all(normal.normalize_str(t) == t for t in (letters + _NO_LETTERS, "éñüßœ"))
        self.direct = same and self.tokenizer.pre_tokenizer is not None and self._pieces(letters) == [letters]
        self.places = Places([])
        self.begin, self.size, self.texts = (np.zeros(0, np.int64) for _ in range(3))
        self.ids = np.zeros(0, np.uint32)

    def _ids_at(self, at: np.ndarray) -> np.ndarray:
        size = self.size[at]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.begin[at] - ends + size, size) + np.arange(total)]

    def _pieces(self, text: str) -> list[str]:
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _tail(self, tail: str) -> list[int] | None:
        """The ids of what follows the letters of a word, or None if it isn't parted from them."""
        if tail not in self.tails:
            if len(self.tails) > CACHED_WORDS:
                self.tails.clear()
            first, *pieces = self._pieces("a" + tail)
            self.tails[tail] = [t.id for piece in pieces for t in self.model.tokenize(piece)] if first == "a" else None
        return self.tails[tail]

    def _parts(self, word: bytes) -> list[int] | None:
        """The ids of a word of small letters, and of ASCII signs after them; None for any other word."""
        text = word.decode()
        letters = text.rstrip(_NO_LETTERS)
        if not (self.direct and letters.isalpha() and letters == letters.lower()) or "<|" in text:
            return None
        tail = self._tail(text[len(letters) :]) if len(letters) < len(text) else []
        if tail is None:
            return None
        known = self.places.get(word[: len(word) - len(text) + len(letters)], len(self.begin))
        if known < len(self.begin):
            return self.ids[self.begin[known] : self.begin[known] + self.size[known]].tolist() + tail
        if letters.isascii():
            return [t.id for t in self.model.tokenize(letters)] + tail
        if not unicodedata.is_normalized("NFC", letters):
            return None
        return [t.id for piece in self._pieces(letters) for t in self.model.tokenize(piece)] + tail

    def _learn(self) -> None:
        new = self.places.new
        found = [self._parts(word) for word in new]
        others = [word.decode() for word, ids in zip(new, found, strict=True) if ids is None]
        slow = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        found = [next(slow).ids if ids is None else ids for ids in found]
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(size.sum()))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(size) - size])
        self.size, self.ids = np.concatenate([self.size, size]), np.concatenate([self.ids, flat])
        self.texts = np.concatenate([self.texts, np.zeros(len(new), np.int64)])
        new.clear()
        # What is remembered needn't be searched for garbage again and again.
        gc.freeze()

    def _forget(self) -> None:
        """Keep the words found in most texts, of those found in more than one."""
        least = max(1, int(np.partition(self.texts, -CACHED_WORDS // 2)[-CACHED_WORDS // 2]))
        kept = np.flatnonzero(self.texts > least)
        words = list(self.places)
        self.places, self.ids = Places([words[i] for i in kept]), self._ids_at(kept)
        # Older finds count half, so that words of the past can leave.
        self.size, self.texts = self.size[kept], self.texts[kept] // 2
        self.begin = np.cumsum(self.size) - self.size

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.places) > CACHED_WORDS:
            self._forget()
        places = []
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            # The tokenizer lower-cases too. Doing it first is the same unless a capital
            # could join an accent that follows it, or be part of a special token.
            if b"\xcc" not in data and b"\xcd" not in data and b"<|" not in data:
                data = data.lower()
            words = data.split()
            places.append(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
        if self.places.new:
            self._learn()
        for at in places:
            self.texts[at] += 1
        return [self._ids_at(at) for at in places]


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's own encoder, kept from one task to the next."""
    return WordEncoder(path)


def id_type(tokenizer: str, end_id: int) -> str:
    """The narrowest little-endian type, of two or four bytes, for all ids of a tokenizer."""
    return "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def token_ids(text: Column, tokenizer: str, end_id: int, kind: str = "<u4") -> Column:
    """The ids of a text and ``end_id`` as the bytes of integers of type ``kind``; a null text is empty."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        end = np.array([end_id], np.uint32)
        for batch in batches:
            out = []
            for i in range(0, len(batch), 256):
                out += [np.concatenate([ids, end]).astype(kind).tobytes() for ids in encoder(tokenizer).encode(list(batch[i : i + 256]))]
            yield pd.Series(out, dtype=object)

    return encode(text)


def write_token_files(tokens: DataFrame, path: str, kind: str = "<u4") -> None:
    """Write ``doc_id`` and ``ids`` (integers of type ``kind``) in ascending ``doc_id`` order, nulls first.

    ``path``/codes has the code length of each id, ``path``/blocks the blocks. A
    block holds whole documents of about ``BLOCK_IDS`` ids together and can be read alone.
    Every count goes into the one code; a row per distinct id reaches the driver.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                own = np.bincount(np.frombuffer(ids, kind), minlength=len(counts))
                own[: len(counts)] += counts
                counts = own
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"id": used, "n": counts[used]})

    counted = tokens.select("ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    codes = pd.DataFrame({"id": used, "length": lengths[used].astype(np.int32)})
    tokens.sparkSession.createDataFrame(codes, "id long, length int").coalesce(1).write.parquet(f"{path}/codes")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book, file = Codebook(lengths), TaskContext.get().partitionId()
        docs, parts, held, block, start = [], [], 0, 0, 0

        def closed() -> pd.DataFrame:
            bits, checkpoints = book.encode(np.concatenate(parts))
            row = (file, block, start, held, docs, [len(p) for p in parts], checkpoints, bits)
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], batch["ids"], strict=True):
                docs.append(None if doc_id is None else int(doc_id))
                parts.append(np.frombuffer(ids, kind))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield closed()
                    docs, parts, held, block, start = [], [], 0, block + 1, start + held
        if docs:
            yield closed()

    # Ids travel as text, as pandas has no whole numbers beside nulls.
    ordered = tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
    ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "ids").mapInPandas(blocks, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (as ``<u4``) of each document in the files."""
    codes = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(codes["id"].max()) + 1 if len(codes) else 1, np.uint8)
    lengths[codes["id"].to_numpy(np.int64)] = codes["length"]

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = Codebook(lengths)
        for batch in batches:
            for b in batch.itertuples():
                ids = book.decode(b.bits, b.checkpoints, b.n_ids).astype("<u4")
                ends = np.cumsum(b.lengths)
                begins = ends - b.lengths
                yield pd.DataFrame({
                    "doc_id": list(b.doc_ids),
                    "start": b.before + b.start + begins,
                    "ids": [ids[i:j].tobytes() for i, j in zip(begins, ends, strict=True)],
                })

    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row for each file.
    sums = {r["file"]: r["n"] for r in blocks.groupBy("file").agg(F.sum("n_ids").alias("n")).collect()}
    before = np.cumsum([0] + [sums[f] for f in sorted(sums)])
    offsets = spark.createDataFrame([(f, int(n)) for f, n in zip(sorted(sums), before, strict=False)], "file int, before long")
    blocks = blocks.join(F.broadcast(offsets), "file").withColumn("doc_ids", F.col("doc_ids").cast("array<string>"))
    found = blocks.mapInPandas(documents, "doc_id string, start long, ids binary")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, end_id: int = 1, path: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to files, and describe each document as read back from them.

    ``tokenizer`` is the file of a tokenizer whose tokens don't span white space, by
    default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names; every
    machine needs it. Files go to ``path``, by default a new folder in the work folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or f"{ensure_work_dir(spark)}/tokens-{uuid.uuid4().hex}"
    docs, kind = read_table(spark, data_dir, "documents"), id_type(tokenizer, end_id)
    write_token_files(staged(docs.select("doc_id", token_ids(F.col("text"), tokenizer, end_id, kind).alias("ids"))), path, kind)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
