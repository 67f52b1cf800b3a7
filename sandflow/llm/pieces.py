"""SentencePiece encoding and decoding with the best segmentation of a unigram model.

A text is written with a marker for every space and one in front. Of all ways to cut it into pieces of the
vocabulary, the one with the highest sum of log scores is taken (Viterbi). Pieces are found in a double-array trie
over bytes. A character that no piece covers is written as its UTF-8 bytes, each a piece of its own.

Pieces never reach from a word over the space after it, so the best segmentation of a text is that of its words one
after another, each with all spaces before it. Each distinct word of a batch is cut once, all of them side by side in
arrays. Models with pieces that do reach over are refused.

Models that hold merge ranks for scores get the log scores of a rank-frequency law instead. Of segmentations with
equal scores the one with the longer last piece wins. A marker character that stands in the text itself is written
as bytes, so decoding gives every text back exactly. Null texts give null, empty texts no pieces.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandflow.llm.batches import extended, ranges, sliced, span_hashes, text_bytes
from sandflow.session import ship_package

MARKER = "▁".encode()
_WINDOW = 512
_BYTE_PENALTY = 20.0  # below the rarest piece for every byte that is spelled out


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as a double-array trie: the child of state s for byte c is base[s] + c, if check there is s."""

    pieces: list[bytes]  # by id; what the piece stands for in a text
    scores: np.ndarray  # log score by id
    byte_ids: np.ndarray  # id of the piece for each single byte
    base: np.ndarray
    check: np.ndarray
    ids: np.ndarray  # id of the piece that ends in a state, or -1
    longest: int
    run: int  # markers in the piece that writes a long run of them best
    long_run: int  # a best segmentation of more markers than these has that piece


def double_array(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``ids`` of a trie over the given pieces; state 0 is the root."""
    tree: dict = {}
    for piece, number in pieces.items():
        node = tree
        for byte in piece:
            node = node.setdefault(byte, {})
        node[-1] = number
    size = 1 << 16
    base, check, ids, free = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32), np.ones(size, bool)
    free[0] = False
    lowest, waiting = 1, [(0, tree)]
    while waiting:
        state, node = waiting.pop()
        ids[state] = node.get(-1, -1)
        children = sorted(b for b in node if b >= 0)
        if not children:
            continue
        at = max(lowest - children[0], 1)
        while True:  # the first place from which every child's cell is free
            if at + _WINDOW + 256 > len(free):
                base, check, ids, free = (np.concatenate([x, np.full(len(x), fill, x.dtype)]) for x, fill in ((base, 0), (check, -1), (ids, -1), (free, True)))
            fits = free[at + children[0]:at + children[0] + _WINDOW].copy()
            for b in children[1:]:
                fits &= free[at + b:at + b + _WINDOW]
            if fits.any():
                at += int(fits.argmax())
                break
            at += _WINDOW
        if len(children) == 1:
            lowest = max(lowest, at + children[0])
        base[state] = at
        for b in children:
            check[at + b], free[at + b] = state, False
            waiting.append((at + b, node[b]))
    return base, check, ids


def load_vocabulary(model_file: str) -> Vocabulary:
    """Pieces and log scores of a SentencePiece model file with byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(n)]
    scores = np.array([model.get_score(i) for i in range(n)])
    special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)])
    byte_ids = np.full(256, -1, np.int32)
    for i in range(n):
        if model.is_byte(i):
            byte_ids[int(texts[i][3:5], 16)] = i
    if (byte_ids < 0).any():
        raise ValueError("the model has no piece for every byte")
    own = scores[~special]
    if np.array_equal(own, np.round(own)):  # ranks, not logarithms
        scores = -np.log(np.maximum(-scores, 0) + 3.0) - np.log(np.log(n))
    usable = {t.encode(): i for i, t in enumerate(texts) if not special[i]}
    if any(MARKER in piece.removeprefix(MARKER * _markers(piece)) for piece in usable):
        raise ValueError("the model has pieces that reach from one word into the next")
    # Of any n whole numbers some add up to a multiple of n. So if there are as many other pieces as the best one has
    # markers, some of them can be replaced by best ones, and fewer others than that are needed.
    runs = {_markers(piece): scores[i] for piece, i in usable.items() if piece == MARKER * _markers(piece)}
    run = max(runs, key=lambda n: (runs[n] / n, n), default=1)
    long_run = run * max(map(_markers, usable), default=1)
    base, check, ids = double_array(usable)
    meaning = [b"" if special[i] else t.encode().replace(MARKER, b" ") for i, t in enumerate(texts)]
    for byte, i in enumerate(byte_ids):
        meaning[i] = bytes([byte])
    return Vocabulary(meaning, scores, byte_ids, base, check, ids, max(map(len, usable), default=1), run, max(long_run, 1))


def _markers(piece: bytes) -> int:
    """Number of markers that the piece begins with."""
    n = 0
    while piece.startswith(MARKER, n * len(MARKER)):
        n += 1
    return n


def best_pieces(words: np.ndarray, offsets: np.ndarray, markers: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best segmentation of many words (bytes end to end), and the number of ids before each word and the end.

    Each word begins with ``markers`` markers; those after them are characters of the text, which no piece stands for.
    """
    v, n, lengths = vocabulary, len(words), np.diff(offsets)
    spelled = v.scores.min() - _BYTE_PENALTY
    # by[k]: id of the piece of k + 1 bytes that begins at each byte
    room = np.repeat(offsets[1:], lengths) - np.arange(n)
    own = np.zeros(n, bool)
    own[:-2] = (words[:-2] == MARKER[0]) & (words[1:-1] == MARKER[1]) & (words[2:] == MARKER[2])
    own[np.repeat(offsets[:-1], markers) + len(MARKER) * ranges(markers)] = False
    shown = np.where(own, np.uint8(255), words)  # a byte that no piece has
    by, state, alive = [], np.zeros(n, np.int64), np.arange(n)
    for k in range(min(v.longest, int(lengths.max(initial=0)))):
        alive = alive[room[alive] > k]
        place = v.base[state[alive]].astype(np.int64) + shown[alive + k]
        good = (v.check[np.minimum(place, len(v.check) - 1)] == state[alive]) & (v.base[state[alive]] > 0)
        alive = alive[good]
        if not len(alive):
            break
        state[alive] = place[good]
        piece = v.ids[state[alive]]
        if (piece >= 0).any():
            by.append((k, alive[piece >= 0], piece[piece >= 0]))
    pieces = np.full((len(by), n), -1, np.int32)
    for line, (_, at, piece) in zip(pieces, by):
        line[at] = piece
    reach = [k for k, _, _ in by]
    # Word by word in columns: step j settles the best way to write the first j bytes of every word that is so long.
    order = np.argsort(-lengths, kind="stable")
    begins, sizes = offsets[:-1][order], lengths[order]
    held = max(reach, default=0) + 2  # steps that a piece can reach back over, and the present one
    best = np.full((held, len(order)), -np.inf)
    last, length = np.full(n, -1, np.int32), np.ones(n, np.int32)  # piece that ends at each byte, and its length
    best[0] = 0.0
    for j in range(1, int(lengths.max(initial=0)) + 1):
        live = int(np.searchsorted(-sizes, -j, "right"))
        end = begins[:live] + j - 1
        top, kind, size = best[(j - 1) % held, :live] + spelled, v.byte_ids[words[end]], np.ones(live, np.int32)
        for k, line in zip(reach, pieces):
            if k >= j:
                break
            piece = line[end - k]
            score = np.where(piece >= 0, best[(j - 1 - k) % held, :live] + v.scores[piece], -np.inf)
            better = score >= top
            top, kind, size = np.where(better, score, top), np.where(better, piece, kind), np.where(better, k + 1, size)
        best[j % held, :live], last[end], length[end] = top, kind, size
    # Back from each word's end, marking the bytes at which chosen pieces end.
    chosen, at, floor = np.zeros(n, bool), offsets[1:][lengths > 0] - 1, offsets[:-1][lengths > 0]
    while len(at):
        chosen[at] = True
        at = at - length[at]
        at, floor = at[at >= floor], floor[at >= floor]
    return last[chosen], np.concatenate([[0], np.cumsum(chosen)])[offsets]


def encode_batch(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows end to end, and the number before each row and the end."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    # Words begin at a row's beginning and at every first space; a first word gets one marker without having a space.
    space = data == 32
    heads = offsets[:-1][np.diff(offsets) > 0]
    begin = space.copy()
    begin[1:] &= ~space[:-1]
    begin[heads] = True
    starts = np.flatnonzero(begin)
    runs = _spaces(space, starts, np.append(starts[1:], len(data))) + np.isin(starts, heads)
    if (runs > vocabulary.long_run).any():  # the piece that is sure to be in a long run is cut off in front
        cuts = np.maximum(-((vocabulary.long_run - runs) // vocabulary.run), 0)
        more = np.repeat(starts - np.isin(starts, heads), cuts) + (ranges(cuts) + 1) * vocabulary.run
        starts = np.union1d(starts, more)
    ends = np.append(starts[1:], len(data))
    bare = np.zeros(len(starts), bool)
    bare[np.searchsorted(starts, heads)] = True
    keys = span_hashes(data, starts, ends, fold=False) << np.uint64(1) | bare.astype(np.uint64)
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    ids, counts = _encode_words(data, starts[first], ends[first], bare[first], vocabulary)
    sizes = np.diff(counts)[which]
    total = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.repeat(counts[:-1][which], sizes) + ranges(sizes)], total[np.searchsorted(starts, offsets)]


def _encode_words(data, starts, ends, bare, vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Write each word with a marker for every space, and find the best pieces."""
    spaces = _spaces(data == 32, starts, ends)
    markers, rest = spaces + bare, ends - starts - spaces
    offsets = np.concatenate([[0], np.cumsum(len(MARKER) * markers + rest)])
    words = np.empty(offsets[-1], np.uint8)
    at = np.repeat(offsets[:-1], markers) + len(MARKER) * ranges(markers)
    for k in range(len(MARKER)):
        words[at + k] = MARKER[k]
    places = ranges(rest)
    words[np.repeat(offsets[1:] - rest, rest) + places] = data[np.repeat(starts + spaces, rest) + places]
    return best_pieces(words, offsets, markers, vocabulary)


def _spaces(space: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of spaces in each word; all of them stand at its beginning."""
    before = np.concatenate([[0], np.cumsum(space)])
    return before[ends] - before[starts]


def decode_ids(ids: np.ndarray, rows: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The texts of id sequences: pieces one after another, without the space that the first marker stands for."""
    lengths = np.array([len(p) for p in vocabulary.pieces])
    begins = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    table = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    sizes = lengths[ids]
    content = table[np.repeat(begins[ids], sizes) + ranges(sizes)]
    offsets = np.concatenate([[0], np.cumsum(sizes)])[rows]
    keep = np.ones(len(content), bool)
    full = np.diff(offsets) > 0
    keep[offsets[:-1][full]] = False
    offsets = offsets - np.concatenate([[0], np.cumsum(full)])
    return pa.LargeStringArray.from_buffers(len(rows) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(content[keep])).cast(pa.string())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """All rows and columns of ``docs`` with ``piece_ids``, the ids of the best segmentation of ``text``."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))  # as large as the vocabulary
    docs = docs.withColumn("text", F.col("text").cast("string")).drop("piece_ids")

    def work(batches):
        vocabulary = held.value
        for batch in sliced(batches, "text"):
            ids, rows = encode_batch(batch["text"], vocabulary)
            lists = pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), pa.array(ids.astype(np.int32)), mask=batch["text"].is_null())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "piece_ids"])

    return docs.mapInArrow(work, extended(docs, "piece_ids array<int>"))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """All rows and columns of ``encoded`` with ``decoded``, the text that ``piece_ids`` stand for."""
    ship_package(encoded.sparkSession)
    held = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))  # as large as the vocabulary
    encoded = encoded.drop("decoded")

    def work(batches):
        vocabulary = held.value
        for big in batches:
            for at in range(0, big.num_rows, 500):
                batch = big.slice(at, 500)
                lists = batch["piece_ids"]
                rows = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
                texts = decode_ids(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), rows, vocabulary)
                texts = pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), texts)
                yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(work, extended(encoded, "decoded string"))
