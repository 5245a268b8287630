"""Packing documents into training sequences beside their lexical neighbours.

Documents are tokenized once and dealt by content to shards of bounded size, so that a
document's neighbours tend to lie in its own shard.  Each shard builds a BM25
index over its documents' token ids.  A seed document opens a window; the index returns the
unused documents nearest to it, which fill the window one after the other.  The one that
crosses its end is cut there, and its rest seeds the next window, so only the last window
of a shard is short.

Defined cases: a null or empty text is the end token alone; repeated rows are packed
each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import functools
import posixpath
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.shingles import LOWER
from millrace.llm.slices import give_back, slices
from millrace.llm.topics import TOPICS, Measure, Topics
from millrace.session import bound_batches, job_dir

#: Tokens that a shard holds at most, unless a single document has more.
SHARD_TOKENS = 1_500_000
K1, B = 1.2, 0.75
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 600_000
#: Runs of letters tokenized together; their tokens take far more memory than their ids.
RUNS_AT_ONCE = 10_000

TOKENS = "doc_id long, ids binary, cell int"
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


#: What a byte of a text is: white space that ends a token, a letter, another sign, or part
#: of a word that is only tokenized whole.
BLANK, LETTER, SIGN, WHOLE = range(4)
#: Bytes in lower case, also those that follow the first one of a letter from À to Þ.
SMALL = LOWER.copy()
SMALL[0x80:0x9F] += 32


class WordTokenizer:
    """Token ids of texts, for vocabularies in lower case in which white space and the ends
    of runs of letters always end a token.

    Such a text's ids are its pieces' ids in a row: runs of letters in lower case, and the
    signs between them.  Words with an apostrophe, which opens contractions, with characters
    beyond ASCII other than the letters from À to ÿ, or with what may open a special token
    stay whole.  Each distinct piece is
    tokenized once and remembered; ids are kept as little-endian 32-bit values.
    """

    #: Letters, then punctuation other than the apostrophe.
    PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, definition: str, remember: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.kinds = np.full(256, WHOLE, np.uint8)
        self.kinds[33:127] = [LETTER if chr(code).isalpha() else SIGN for code in range(33, 127)]
        self.kinds[[10, 32]] = BLANK
        # The letters from À to ÿ: 0xC3 and one of these; × and ÷ are none.
        self.kinds[[0xC3, *range(0x80, 0xC0)]] = LETTER
        self.kinds[[0x97, 0xB7]] = WHOLE
        self.kinds[[ord("'"), *(token.content.encode()[0] for token in self.tokenizer.get_added_tokens_decoder().values())]] = WHOLE
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _learn_runs(self, runs: list[str]) -> None:
        """Remember the ids of runs of small letters."""
        for at in range(0, len(runs), RUNS_AT_ONCE):
            some = runs[at:at + RUNS_AT_ONCE]
            ids = np.array(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends, raw = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist(), ids.tobytes()
            self.known.update(zip(some, map(raw.__getitem__, map(slice, [0, *ends], ends))))

    def _learn_others(self, words: list[str]) -> None:
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of distinct pieces.  Letters are often known from another word."""
        known = self.known
        self._learn_runs([word for word in new if word.isascii() and word.isalpha() and word.islower()])
        others = [word for word in new if word not in known]
        split = {word: found.groups() for word in others if (found := self.PLAIN.fullmatch(word.lower()))}
        self._learn_runs(list({run for run, _ in split.values()}.difference(known)))
        self._learn_others(list({mark for _, mark in split.values()}.union(word for word in others if word not in split).difference(known)))
        for word, (run, mark) in split.items():
            known[word] = known[run] + known[mark]

    def _pieces(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """All pieces in a row, and the number of those before each text and at the end."""
        raw = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
        kinds = self.kinds[raw]
        # Stretches of one kind; the first is blank, as is the last.
        starts = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1))
        lengths, kind = np.diff(starts, append=len(raw)), kinds[starts]
        blank = kind == BLANK
        word = np.cumsum(blank)
        whole = np.zeros(word[-1] + 1, bool)
        whole[word[kind == WHOLE]] = True
        whole = whole[word]
        opens = ~blank & (~whole | np.concatenate(([False], blank[:-1])))
        letters = np.where(np.repeat(whole, lengths), raw, SMALL[raw])[kinds != BLANK]
        offsets = np.append((starts - np.cumsum(lengths * blank))[opens], len(letters)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        return pieces, np.searchsorted(starts[opens], np.cumsum([0, *(len(text) + 1 for text in texts)]))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of texts in UTF-8."""
        pieces, bounds = self._pieces(texts)
        coded = pieces.dictionary_encode()
        distinct, known = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known
        if len(known) > self.remember:
            known.clear()
        self._learn([piece for piece in distinct if piece not in known])
        found = pa.array(list(map(known.__getitem__, distinct)), pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[bounds].tolist()
        ids = memoryview(found.buffers()[2] or b"")
        return [bytes(ids[a:b]) for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str, remember: int) -> WordTokenizer:
    return WordTokenizer(definition, remember)


def _ids(docs: DataFrame, definition: str, end_id: int, remember: int, width: str) -> DataFrame:
    """``doc_id`` and token ids with the end token as numbers of type ``width``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tokenizer(shared.value, remember)
        end = np.array([end_id], "<u4").tobytes()
        for part in slices(batches):
            ids = [np.frombuffer(found + end, "<u4").astype(width).tobytes() for found in words.encode(part["text"].cast(pa.large_binary()).to_pylist())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, "doc_id long, ids binary")


def _arrays(part: pa.RecordBatch, width: str) -> list[np.ndarray]:
    return [np.frombuffer(x, width) for x in part["ids"].to_pylist()]


def total(tokens: DataFrame, width: str, measure: Measure) -> np.ndarray:
    """The sum over all documents of the table of whole numbers that ``measure`` finds in some."""
    shared = tokens.sparkSession.sparkContext.broadcast(measure)

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for part in slices(batches):
            new = shared.value(_arrays(part, width))
            found = new if found is None else found + new
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(found)), pa.int32()), pa.array([row.tobytes() for row in found], pa.binary())], ["row", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sums = sum(np.frombuffer(x, np.int64) for x in rows["sums"])
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [sums.tobytes()]})

    # As many short rows as the measure has, however many documents there are.
    rows = tokens.select("ids").mapInArrow(some, "row int, sums binary").groupBy("row").applyInPandas(add, "row int, sums binary").collect()
    return np.array([np.frombuffer(sums, np.int64) for _, sums in sorted(rows)])


def tokenize(docs: DataFrame, definition: str, end_id: int, remember: int, width: str, n_ids: int) -> DataFrame:
    """All documents' ids, from a stored table, and their cells, which follow topics learnt
    from all documents."""
    spark = docs.sparkSession
    path = posixpath.join(job_dir(spark, "packing"), "tokens")
    _ids(docs, definition, end_id, remember, width).write.parquet(path)
    tokens = spark.read.parquet(path)
    # Only hashes are sorted, so no ids are shuffled.
    hashes = [row[0] for row in tokens.select(F.xxhash64("ids").alias("hash")).orderBy("hash").limit(TOPICS).collect()]
    # One number per kind of token, so a row is never larger than the vocabulary.
    kinds = F.udf(lambda ids: np.unique(np.frombuffer(ids, width)).tobytes(), "binary")
    found = tokens.select(F.xxhash64("ids").alias("hash"), "ids").where(F.col("hash").isin(hashes)).dropDuplicates(["hash"]).select("hash", kinds("ids")).collect()
    held = {row[0]: np.frombuffer(row[1], width) for row in found}
    topics = spark.sparkContext.broadcast(Topics([held[x] for x in hashes], n_ids, lambda measure: total(tokens, width, measure), tokens.count()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            cells = pa.array(topics.value.cells(_arrays(part, width)), pa.int32())
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], cells], ["doc_id", "ids", "cell"])

    return tokens.mapInArrow(place, TOKENS)


def deal(sizes: dict[int, int], most: int) -> list[tuple[int, int, int]]:
    """Cells, in order, with their first shard and the number of shards they are split over.

    Neighbouring cells share a shard while they fit; a cell above ``most`` has its own.
    """
    dealt, shard, filled = [], 0, 0
    for cell, size in sorted(sizes.items()):
        if filled and filled + size > most:
            shard, filled = shard + 1, 0
        parts = -(-size // most)
        dealt.append((cell, shard, parts))
        shard, filled = (shard + parts, 0) if parts > 1 else (shard, filled + size)
    return dealt


class Index:
    """A BM25 index over documents given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        lengths = np.array([len(d) for d in docs])
        ids = np.concatenate(docs)
        # Half the memory wherever a term and a document fit into 32 bits.
        number = np.uint32 if (int(ids.max()) + 1) * n < 1 << 32 else np.int64
        keys, counts = np.unique(ids.astype(number) * number(n) + np.repeat(np.arange(n, dtype=number), lengths), return_counts=True)
        terms, self.owners = np.divmod(keys, n)
        self.names, self.first, self.held = np.unique(terms, return_index=True, return_counts=True)
        # Terms in over half of all documents weigh nothing.
        rarity = np.maximum(np.log((n - self.held + 0.5) / (self.held + 0.5)), 0)
        self.useful = rarity > 0
        self.weights = np.repeat(rarity, self.held) * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.owners] / lengths.mean()))
        self.n, self.docs = n, docs

    def scores(self, doc: int) -> np.ndarray:
        """How near every document is to one of them."""
        terms = np.searchsorted(self.names, np.unique(self.docs[doc]))
        terms = terms[self.useful[terms]]
        held = self.held[terms]
        at = np.repeat(self.first[terms] - np.cumsum(held) + held, held) + np.arange(held.sum())
        return np.bincount(self.owners[at], self.weights[at], self.n)


def reading_order(index: Index, lengths: np.ndarray, window: int) -> Iterator[int]:
    """Documents in the order in which windows take them in."""
    unused = np.ones(index.n, bool)
    seed, scores, filled, later = None, None, 0, 0
    for _ in range(index.n):
        doc = None
        if filled:
            scores = index.scores(seed) if scores is None else scores
            nearest = int(np.argmax(np.where(unused, scores, 0)))
            doc = nearest if unused[nearest] and scores[nearest] > 0 else None
        if doc is None:
            while not unused[later]:
                later += 1
            doc = later
        unused[doc] = False
        yield doc
        if not filled or filled + lengths[doc] > window:
            seed, scores = doc, None
        filled = (filled + int(lengths[doc])) % window


def pack(docs: DataFrame, definition: str, end_id: int, window: int = 2048, remember: int = REMEMBERED_WORDS) -> DataFrame:
    """Pieces of documents with their place in a sequence and their ids.

    ``definition`` is a tokenizer's JSON.  ``ids`` holds little-endian 32-bit values.
    Workers that remember fewer words (``remember``) need less memory and more time.
    """
    bound_batches(docs.sparkSession)
    n_ids = max(end_id, *_tokenizer(definition, remember).tokenizer.get_vocab().values()) + 1
    width = "<u2" if n_ids <= 1 << 16 else "<u4"
    tokens = tokenize(docs, definition, end_id, remember, width, n_ids)
    # At most one row per cell, of which there is a fixed number.
    sizes = tokens.groupBy("cell").agg(F.sum(F.octet_length("ids").cast("long"))).collect()
    dealt = deal({cell: size // int(width[-1]) for cell, size in sizes}, SHARD_TOKENS)
    shards = docs.sparkSession.createDataFrame(dealt, "cell int, first int, parts int")
    # Rows of a split cell take turns, since many may be copies with one id.
    shard = (F.col("first") + F.pmod(F.monotonically_increasing_id(), F.col("parts"))).cast("int").alias("shard")

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        # This worker may have tokenized before; all ids are stored by now.
        _tokenizer.cache_clear()
        give_back()
        rows = rows.sort_values(["doc_id", "ids"]).reset_index(drop=True)
        ids = [np.frombuffer(x, width) for x in rows["ids"]]
        lengths = np.array([len(x) for x in ids])
        pieces, at, base = [], 0, int(rows["shard"].iloc[0]) << 32
        for doc in reading_order(Index(ids), lengths, window):
            doc_id, raw, total, start = rows["doc_id"].iat[doc], ids[doc].astype("<u4").tobytes(), int(lengths[doc]), 0
            while start < total:
                length = min(total - start, window - at % window)
                pieces.append((doc_id, start, length, total, base + at // window, at % window, raw[4 * start:4 * (start + length)]))
                start, at = start + length, at + length
        return pd.DataFrame(pieces, columns=[field.split()[0] for field in PIECES.split(", ")])

    return tokens.join(F.broadcast(shards), "cell").select("doc_id", "ids", shard).groupBy("shard").applyInPandas(fill, PIECES)
