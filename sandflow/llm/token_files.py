"""Compressed files of token ids: an adaptive, context-mixing range coder.

A file holds a share of the documents in order of ``doc_id``, cut into blocks of at most ``BLOCK`` ids. Each block
is coded on its own, starts from the same state and carries its length and checksum, so a damaged block is found and
costs no other. Three predictions are mixed for every id: the id that last followed the two ids before it (order 2),
the one that last followed the id before it (order 1), and the share of each id in the file (order 0). How much weight
the first two get follows from how often they were right so far in the block, given how sure they are.

The coder works on all blocks of a file side by side in arrays: a step codes one id of every block.

Layout, all numbers little-endian: the magic ``IDRC2``, a line of JSON (ids and their shares, blocks, documents), the
blocks' table (ids, checksum, 16-bit words), the document table (doc_id, ids), the words of all blocks.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandflow.llm.batches import sliced
from sandflow.session import run_dir, ship_package, target_partitions
from sandflow.sources.files import filesystem_for, qualified

MAGIC = b"IDRC2\n"
SEPARATORS = "\x1c\x1d\x1e\x1f"
MARK = SEPARATORS[-1]
BLOCK = 1024  # ids
FILE_IDS = 3_000_000  # a step codes one id of every block, so a file of many blocks costs less for each id
KNOWN_WORDS = 900_000
#: How many tokenizers part words: contractions, letters, single digits, other signs.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Words of ASCII and the letters of Latin-1, without ' (contractions) and < (special tokens), and their parts other than letters.
PLAIN = "^[!-&(-;=-~À-ÖØ-öø-ÿ]+$"
PARTS = r"([0-9]|[!-/:-@\[-`{-~]+)"
_SLOTS = 256  # contexts remembered by each block and order
_GAP = 16  # between blocks in memory: at distances of a power of two they would push each other out of the cache
_UNITS = 1 << 20  # the total of order 0
_FULL, _SMALL = 2.0**48, 2.0**32  # a range begins full and is widened by a word once it is small
_LEAST, _MOST, _PACE = 1 / 128, 31 / 32, 1 / 16  # bounds of the share that a prediction gets, and how fast it changes
_TRUST = np.array([_LEAST, 0.2, 0.4, 0.7])  # shares at first: nothing remembered, then by confidence


def _shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and how much of the total of ``_UNITS`` each has, at least 1."""
    counts = np.bincount(ids)
    kinds = np.flatnonzero(counts)
    counts = counts[kinds]
    total = _UNITS
    if len(kinds) > total // 2:
        raise ValueError("more distinct ids than a file can hold")
    widths = 1 + counts * (total - len(kinds)) // counts.sum()
    widths[counts.argmax()] += total - widths.sum()
    return kinds, widths


def _pick(chosen: np.ndarray, x, y) -> np.ndarray:
    """``x`` where chosen, else ``y``. Unlike ``np.where`` it has no branches, which are slow when choices look random."""
    return y + (x - y) * chosen


class _Blocks:
    """What every block has learned so far: its remembered followers, how far to trust them, and the width of its range.

    Row 0 of the arrays is order 2 and row 1 is order 1. Widths are whole numbers below 2 ** 53 held as floats, which are exact
    and need no conversion between the steps.
    """

    def __init__(self, n: int, widths: np.ndarray):
        # Symbols count from 1. Symbol 0 takes the whole range: it stands for ids that order 0 has no part in.
        self.widths = np.concatenate([[_UNITS], widths]).astype(float)
        self.below = np.concatenate([[0], np.cumsum(widths) - widths]).astype(float)
        self.followers = np.zeros(2 * n * _SLOTS, np.int32)  # symbol * 4 + confidence
        self.trust = np.tile(_TRUST, 2 * n)  # by confidence: the share that a prediction gets
        self.first, self.own = np.arange(2 * n).reshape(2, n) * _SLOTS, np.arange(2 * n).reshape(2, n) * 4
        self.context, self.span = np.zeros((2, n), np.int64), np.full(n, _FULL)

    def predict(self, live: int) -> None:
        """Look up the symbols predicted for the first blocks, and cut their shares from the ranges."""
        self.at = (self.context[:, :live] >> 20 & _SLOTS - 1) + self.first[:, :live]
        held = self.followers.take(self.at, mode="clip")
        self.guess, self.sure = held >> 2, held & 3
        self.kind = self.own[:, :live] + self.sure
        self.share = self.trust.take(self.kind, mode="clip")
        span = self.span[:live]
        self.two = np.floor(span * self.share[0])
        self.one = np.floor((span - self.two) * self.share[1])
        self.both = self.two + self.one

    def narrow(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the part of each symbol begins in its range and how wide it is; learns the symbols."""
        live = len(symbols)
        hit = self.guess == symbols
        two, one = hit
        miss = ~(two | one)
        begin = self.both * miss + self.two * (one > two)
        unit = np.floor(((self.span[:live] - self.both) * miss + self.two * two + self.one * one) * (1 / _UNITS))
        symbol = symbols * miss
        begin += unit * self.below.take(symbol, mode="clip")
        self.trust[self.kind] = self.share + (hit * (_MOST - _LEAST) + (_LEAST - self.share)) * _PACE
        self.followers[self.at] = symbols * 4 + np.minimum(self.sure * hit + 1, 3)
        mixed = symbols * 2654435761
        self.context[0, :live] = self.context[1, :live] * 5 + mixed
        self.context[1, :live] = mixed
        return begin, unit * self.widths.take(symbol, mode="clip")


def _live(lengths: np.ndarray) -> list[int]:
    """How many blocks have an id at each step."""
    return np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), "right").tolist()


def encode_blocks(symbols: np.ndarray, lengths: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit words of all blocks end to end, and how many each has.

    ``symbols`` are places in the table of ids, counted from 1, blocks end to end. All blocks but the last are equally long.
    """
    n, steps = len(lengths), int(lengths.max(initial=0))
    by_block = np.zeros((n, steps + _GAP), np.int32)
    by_block[:-1, :steps] = symbols[:(n - 1) * steps].reshape(n - 1, steps)
    by_block[-1, :lengths[-1]] = symbols[(n - 1) * steps:]
    blocks, low, row = _Blocks(n, widths), np.zeros(n), 0
    words, sent = np.zeros((2 * steps + 2, n), np.uint32), np.zeros((2 * steps + 2, n), bool)
    for own, live in zip(by_block.T, _live(lengths)):
        blocks.predict(live)
        begin, span = blocks.narrow(own[:live].astype(np.int64))
        begin += low[:live]
        small = span < _SMALL
        top = np.floor(begin * (1 / _SMALL))  # may hold a carry for the word before it until the end
        words[row, :live], sent[row, :live] = top, small
        more = small * 65535.0 + 1
        low[:live], blocks.span[:live] = (begin - top * (small * _SMALL)) * more, span * more
        row += 1
        if blocks.span[:live].min() < _SMALL:  # a rare id may need two words
            few = np.flatnonzero(blocks.span[:live] < _SMALL)
            top = np.floor(low[few] * (1 / _SMALL))
            words[row, few], sent[row, few] = top, True
            low[few] = (low[few] - top * _SMALL) * 65536
            blocks.span[few] *= 65536
            row += 1
    low = np.ceil(low * (1 / 65536))  # two more words name a number in the range, whatever follows them
    words[row], words[row + 1], sent[row:row + 2] = np.floor(low * (1 / 65536)), low % 65536, True
    words, counts = words[:row + 2].T[sent[:row + 2].T], sent.sum(0)
    while (carry := words >> 16).any():
        words &= 65535
        words[:-1] += carry[1:]
    return words.astype("<u2"), counts


def decode_blocks(words: np.ndarray, first: np.ndarray, lengths: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The symbols of all blocks end to end; block i begins at ``words[first[i]]``."""
    owner = np.repeat(np.arange(1, len(widths) + 1, dtype=np.int32), widths)  # symbol of each unit of order 0
    n, steps = len(lengths), int(lengths.max(initial=0))
    blocks, by_block = _Blocks(n, widths), np.zeros((n, steps + _GAP), np.int32)
    words, at = np.concatenate([words, np.zeros(4, words.dtype)]), first.astype(np.int64)
    code = words[at] * _SMALL + words[at + 1] * 65536.0 + words[at + 2]
    at = at + 3
    with np.errstate(over="ignore"):  # the code of a damaged block may leave its range
        for out, live in zip(by_block.T, _live(lengths)):
            blocks.predict(live)
            now, both = code[:live], blocks.both
            unit = np.floor((blocks.span[:live] - both) * (1 / _UNITS))
            place = np.minimum(np.maximum(now - both, 0) / unit, _UNITS - 1).astype(np.int64)
            own = owner.take(place, mode="clip")
            two, hit = now < blocks.two, now < both
            own = _pick(hit, _pick(two, blocks.guess[0], blocks.guess[1]), own)
            out[:live] = own
            begin, span = blocks.narrow(own.astype(np.int64))
            small = span < _SMALL
            more = small * 65535.0 + 1
            code[:live], blocks.span[:live] = (now - begin) * more + words.take(at[:live], mode="clip") * small, span * more
            at[:live] += small
            if blocks.span[:live].min() < _SMALL:
                few = np.flatnonzero(blocks.span[:live] < _SMALL)
                code[few] = code[few] * 65536 + words.take(at[few], mode="clip")
                blocks.span[few] *= 65536
                at[few] += 1
    return by_block[:, :steps].reshape(-1)[:lengths.sum()]


def _cut(counts: int) -> np.ndarray:
    full, rest = divmod(counts, BLOCK)
    return np.array([BLOCK] * full + [rest] * (rest > 0), np.int64)


def pack(doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> bytes:
    """One file with the ids of some documents, end to end in ``ids``."""
    kinds, widths = _shares(ids) if len(ids) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    lengths = _cut(len(ids))
    place = np.zeros(kinds.max(initial=-1) + 1, np.int32)
    place[kinds] = np.arange(1, len(kinds) + 1)
    words, counts = encode_blocks(place[ids], lengths, widths) if len(ids) else (np.zeros(0, "<u2"), lengths)
    ends = np.cumsum(lengths)
    raw = ids.astype("<u4")
    sums = np.array([zlib.crc32(raw[e - n:e]) for e, n in zip(ends, lengths)], "<u4")
    table = np.array([lengths, sums, counts], "<u4").T
    head = json.dumps({"ids": kinds.tolist(), "widths": widths.tolist(), "blocks": len(table), "documents": len(doc_ids)}).encode()
    return b"".join([MAGIC, head, b"\n", table.tobytes(), np.array([doc_ids, sizes], "<i8").tobytes(), words.tobytes()])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc_ids, sizes, ids`` of a file; a block that fails its checksum raises an error."""
    if not data.startswith(MAGIC):
        raise ValueError("not a file of token ids")
    end = data.index(b"\n", len(MAGIC))
    head = json.loads(data[len(MAGIC):end])
    table = np.frombuffer(data, "<u4", 3 * head["blocks"], end + 1).reshape(-1, 3).astype(np.int64)
    at = end + 1 + 12 * head["blocks"]
    doc_ids, sizes = np.frombuffer(data, "<i8", 2 * head["documents"], at).reshape(2, -1)
    words = np.frombuffer(data, "<u2", int(table[:, 2].sum()), at + 16 * head["documents"])
    symbols = decode_blocks(words, np.cumsum(table[:, 2]) - table[:, 2], table[:, 0], np.array(head["widths"], np.int64)) if len(table) else np.zeros(0, np.int32)
    ids = np.array([0, *head["ids"]], "<u4")[symbols]
    for k, (stop, n, total) in enumerate(zip(np.cumsum(table[:, 0]), table[:, 0], table[:, 1])):
        if zlib.crc32(ids[stop - n:stop]) != total:
            raise ValueError(f"block {k} is damaged")
    return doc_ids, sizes, ids


def spaced_words(text: str) -> list[str]:
    """Runs without white space. The four separators that Python counts as white space have ids of their own."""
    if not any(c in text for c in SEPARATORS):
        return text.split()
    return [w for w in re.split(rf"[^\S{SEPARATORS}]+", text) if w]


def _runs(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``ids`` that begin at ``starts``, end to end."""
    stops = np.cumsum(sizes)
    return ids[np.repeat(starts - stops + sizes, sizes) + np.arange(sizes.sum())]


def _parts_plain_words(definition: dict) -> bool:
    """Whether the tokenizer surely ignores the case of words that are ``PLAIN`` and encodes their ``PARTS`` one by one."""
    normal, cut, model = (definition.get(k) or {} for k in ("normalizer", "pre_tokenizer", "model"))
    steps = cut.get("pretokenizers", [])
    return (
        [n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
        and normal["normalizers"][1]["pattern"] == {"Regex": r"\s+"}
        and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and steps[0] == {"type": "Split", "pattern": {"Regex": WORD_PARTS}, "behavior": "Removed", "invert": True}
        and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
        and model.get("type") == "BPE" and bool(model.get("end_of_word_suffix"))
        and all(t["content"].startswith("<") for t in definition.get("added_tokens", []))
    )


class WordTokenizer:
    """A tokenizer that drops white space. Since that parts tokens, each distinct word is encoded once and remembered.

    A tokenizer that also ignores case and parts letters, digits and other signs (``PARTS``) gets words of plain
    characters cut there first, so that "Word", "word," and "(word)" are encoded once between them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else -1
        self.plain = None
        if _parts_plain_words(json.loads(definition)):
            # The same model; what the rest of the tokenizer does to a part of a plain word is done already.
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a part
            self.last[[i for token, i in vocabulary.items() if token.endswith(self.tokenizer.model.end_of_word_suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {"": 0}  # place of each word or part in the two arrays below
        self.ends, self.ids = np.zeros(2, np.int64), np.zeros(0, np.uint32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word and all ids."""
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for k in range(0, len(words), 100):
            lot = words[k:k + 100]
            # One text for many words costs less than a text for each; a mark between them shows where each one ends.
            found = np.array(self.tokenizer.encode_batch_fast([f" {MARK} ".join(lot)], add_special_tokens=False)[0].ids, np.uint32)
            marks = np.flatnonzero(found == self.mark)
            if len(marks) == len(lot) - 1:
                size, found = np.diff(np.concatenate([[-1], marks, [len(found)]])) - 1, np.delete(found, marks)
            else:  # a word holds the mark, or the tokenizer has no id for it alone
                each = self.tokenizer.encode(lot, is_pretokenized=True, add_special_tokens=False)
                size, found = np.bincount(np.array(each.word_ids, np.int64), minlength=len(lot)), np.array(each.ids, np.uint32)
            sizes.append(size)
            ids.append(found)
        return np.concatenate(sizes), np.concatenate(ids)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts of plain words, whose last ids show where they end."""
        texts = [" ".join(parts[k:k + 100]) for k in range(0, len(parts), 100)]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(self.plain.encode_batch_fast([t], add_special_tokens=False)[0].ids, np.uint32) for t in texts)])
        stops = np.flatnonzero(self.last[ids])
        return (np.diff(stops, prepend=-1), ids) if len(stops) == len(parts) else self._encode_words(parts)

    def _learn(self, words: list[str]) -> np.ndarray:
        """Remember new words; returns their places."""
        if not words:
            return np.zeros(0, np.int64)
        plain = pc.match_substring_regex(pa.array(words), PLAIN).to_numpy(zero_copy_only=False) if self.plain else np.zeros(len(words), bool)
        parts, others = list(compress(words, plain)), list(compress(words, ~plain))
        (sizes, ids), (more_sizes, more_ids) = self._encode_parts(parts) if parts else self._encode_words([]), self._encode_words(others)
        first, places = len(self.known), np.empty(len(words), np.int64)
        self.known.update(zip(parts + others, range(first, first + len(words))))
        places[plain], places[~plain] = np.arange(first, first + len(parts)), np.arange(first + len(parts), first + len(words))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([sizes, more_sizes]))])
        self.ids = np.concatenate([self.ids, ids, more_ids])
        return places

    def _encode_distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word end, after a zero, and all ids."""
        stops = np.arange(len(words) + 1)
        if self.plain:
            cut = pc.replace_substring_regex(pc.utf8_lower(words), PARTS, r" \1 ")  # an empty part has no ids
            parts = pc.split_pattern(pc.if_else(pc.match_substring_regex(words, PLAIN), cut, words), " ")
            stops, words = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy())]), parts.flatten()
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = at < 0
        at[new] = self._learn(list(compress(distinct, new)))
        at = at[words.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        return np.concatenate([[0], np.cumsum(sizes)])[stops], _runs(self.ids, self.ends[at], sizes)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text and all ids end to end; each text ends with ``end_id``. Null is empty."""
        texts = pc.fill_null(texts, "")
        if len(self.known) > KNOWN_WORDS or len(self.ids) > 10 * KNOWN_WORDS:  # the memory of a word list that grows with the text is bounded by starting anew
            self.forget()
        if pc.any(pc.match_substring_regex(texts, f"[{SEPARATORS}]")).as_py():
            split = pa.array([spaced_words(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.utf8_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ends, ids = self._encode_distinct(words.dictionary)
        at = words.indices.to_numpy()
        sizes = np.diff(ends)[at]
        ids = _runs(ids, ends[at], sizes)
        rows = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        stops = np.concatenate([[0], np.cumsum(sizes)])[rows]
        return np.diff(stops) + 1, np.insert(ids, stops[1:], end_id)


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One for all tasks of a worker, which then also share the words."""
    return WordTokenizer(definition)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode ``text`` and write the ids in ascending ``doc_id`` order; returns ``(part, path, n_ids, n_documents)``.

    The files of a part follow each other by name, and parts by number. The tokenizer must drop white space. A task
    that runs twice writes files of its own; only those in the returned table count. Null and empty texts have the end
    id only. Rows without a ``doc_id`` come first; rows that repeat one stand side by side.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = qualified(spark, folder)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())  # as large as the vocabulary

    def write(batches):
        from pyspark import TaskContext

        tokenizer = _tokenizer(definition.value)
        store, root = filesystem_for(folder)
        store.create_dir(root, recursive=True)
        part, written = TaskContext.get().partitionId(), []
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # doc_ids, numbers of ids, ids

        def flush():
            name = f"{root}/part-{part:06d}-{len(written):05d}-{uuid.uuid4().hex}.ids"
            doc_ids, sizes, ids = map(np.concatenate, zip(*waiting))
            waiting.clear()
            with store.open_output_stream(name) as out:
                out.write(pack(doc_ids, sizes, ids))
            written.append((name, len(ids), len(doc_ids)))

        for batch in sliced(batches, "text", 4_000_000):
            waiting.append((pc.fill_null(batch["doc_id"], -(2**63)).to_numpy(), *tokenizer.encode(batch["text"], end_id)))
            if sum(len(ids) for *_, ids in waiting) >= FILE_IDS:
                flush()
        if waiting:
            flush()
        yield pa.RecordBatch.from_arrays(
            [pa.array([part] * len(written), pa.int32()), pa.array([w[0] for w in written], pa.string()), *(pa.array([w[i] for w in written], pa.int64()) for i in (1, 2))],
            names=["part", "path", "n_ids", "n_documents"])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange(target_partitions(spark), "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    files = ordered.mapInArrow(write, "part int, path string, n_ids long, n_documents long")
    files.write.parquet(f"{folder}/files.parquet")  # says which files count
    return spark.read.parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, ``start`` being the number of ids before it.

    The list of files reaches the driver: one short row for millions of ids.
    """
    ship_package(spark)
    folder = qualified(spark, folder)
    files = sorted((r.part, r.path.rpartition("/")[2], r.n_ids) for r in spark.read.parquet(f"{folder}/files.parquet").collect())
    starts = np.cumsum([0, *(n for *_, n in files)]).tolist()
    listed = spark.createDataFrame([(name, start) for (_, name, _), start in zip(files, starts)], "name string, start long")

    def read(batches):
        store, root = filesystem_for(folder)
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                with store.open_input_stream(f"{root}/{name}") as f:
                    doc_ids, sizes, ids = unpack(f.read())
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == -(2**63)), pa.array(start + ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return listed.repartition(max(len(files), 1)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(spark: SparkSession) -> str:
    """A new folder for token files where all executors can write, as a URI."""
    folder = run_dir(spark, "token-files")
    return qualified(spark, folder)
