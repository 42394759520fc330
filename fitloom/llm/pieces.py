"""SentencePiece encoding and decoding of documents.

Each word is scanned once by an Aho-Corasick automaton built from the model's pieces. The output links list every piece
that ends at the current position, and each match updates the best score for that position (Viterbi).

A unigram model scores a piece by its log probability. BPE scores are merge priorities and cannot be summed, so a BPE
transition scores 0 if merging would leave the piece and its predecessor unchanged, and minus infinity otherwise.
Exactly one path has a finite score, and it matches standard BPE merging. Both model types therefore produce the ids
that the model was trained with.

Encoding and decoding are narrow transformations with no shuffle. Only the model file is broadcast, after a size check.
"""

import math
import os
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from fitloom.operators.skew import repartition_small_scan

MODEL_FILE = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 << 20
_SPACE_MARKER = "▁"
# Sentinel for out-of-vocabulary characters. It is a lone surrogate, so it cannot occur in valid text.
_UNKNOWN_CHAR = "\ud800"
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 500_000
_SHARED_PREFIX_CHARS = 64
_OUTPUT_BATCH_ROWS = 256


class _BoundedCache(dict):
    """A memoization cache for a single-argument function that is cleared when full. Faster than an LRU cache."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self.function(key)
        return result


class SentencePieceModel:
    """A SentencePiece model as an Aho-Corasick automaton. State 0 is the root; a piece is identified by its state."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = model.trainer_spec
        piece_types = model.SentencePiece
        self.is_bpe = trainer.model_type == trainer.BPE
        if not self.is_bpe and trainer.model_type != trainer.UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        if any(piece.type == piece_types.UNUSED for piece in model.pieces):
            raise ValueError("models with unused pieces are not supported")
        self.normalize = SentencePieceProcessor(model_proto=model_bytes).normalize
        self.adds_space = model.normalizer_spec.add_dummy_prefix
        self.unknown_id = trainer.unk_id
        self.byte_ids = {}
        self.ids = {}
        self.scores = {}
        surfaces = []
        self.reserved_ids = {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.type == piece_types.NORMAL:
                self.ids[piece.piece], self.scores[piece.piece] = (
                    struct.pack("i", piece_id),
                    piece.score,
                )
                surfaces.append(piece.piece.replace(_SPACE_MARKER, " ").encode())
            elif piece.type == piece_types.USER_DEFINED:
                self.reserved_ids[piece.piece] = struct.pack("i", piece_id)
                surfaces.append(piece.piece.replace(_SPACE_MARKER, " ").encode())
            elif piece.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(piece.piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = struct.pack("i", piece_id)
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if piece.type == piece_types.UNKNOWN
                    else b""
                )
        self.surfaces = np.array(surfaces, object)
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY

        # Treat every single character as a piece, unknown if necessary, so that a path always exists.
        self.children, self.spelling = [{}], [""]
        self._link_states(
            {
                self._insert(piece)
                for piece in (*self.scores, *set("".join(self.scores)), _UNKNOWN_CHAR)
            }
        )
        self.words = self._word_pattern()
        reserved_pattern = "|".join(
            map(re.escape, sorted(self.reserved_ids, key=len, reverse=True))
        )
        self.reserved = re.compile(f"({reserved_pattern})")
        self.merges, self.step_scores = _BoundedCache(self._merges), _BoundedCache(
            self._step_score
        )

    def _insert(self, piece: str) -> int:
        state = 0
        for char in piece:
            if char not in self.children[state]:
                self.children[state][char] = len(self.children)
                self.children.append({})
                self.spelling.append(self.spelling[state] + char)
            state = self.children[state][char]
        return state

    def _link_states(self, piece_states: set[int]) -> None:
        """Build each state's failure link (its longest proper suffix in the trie) and list of the pieces ending there.

        ``output`` holds linked lists of (piece, negated length, id, link to the next shorter piece or None).
        """
        self.failure, self.output = [0] * len(self.children), [None] * len(
            self.children
        )
        queue = list(self.children[0].values())
        for state in queue:
            prefix = self.spelling[state]
            suffix_link = self.output[self.failure[state]]
            link = state, -len(prefix), self.ids.get(prefix), suffix_link
            self.output[state] = link if state in piece_states else suffix_link
            for char, child in self.children[state].items():
                self.failure[child] = self._follow(self.failure[state], char)
                queue.append(child)

    def _follow(self, state: int, char: str) -> int:
        while char not in self.children[state]:
            state, char = self.failure[state], char if state else _UNKNOWN_CHAR
        return self.children[state][char]

    def _word_pattern(self) -> re.Pattern:
        """Build a regex that splits text only at boundaries no piece can span, so words can be segmented independently.

        Characters that occur in the same piece are grouped into one script, and a word is a run of one script after any
        leading spaces. If pieces span spaces, the space is an ordinary character and merges all scripts it occurs with.
        """
        script_by_char: dict[str, frozenset[str]] = {}
        spans_spaces = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in self.scores
        )
        for piece in self.scores:
            chars = piece if spans_spaces else piece.lstrip(_SPACE_MARKER)
            if len(chars) > 1 and not script_by_char.get(
                chars[0], frozenset()
            ).issuperset(chars):
                script = frozenset(chars).union(
                    *(script_by_char.get(char, ()) for char in chars)
                )
                script_by_char.update(dict.fromkeys(script, script))
        scripts = sorted(
            ("".join(sorted(script)) for script in set(script_by_char.values())),
            key=len,
            reverse=True,
        )
        script_pattern = "".join(f"[{re.escape(script)}]+|" for script in scripts)
        return re.compile(f"{_SPACE_MARKER}*(?:{script_pattern}.)", re.DOTALL)

    def _cut(self, text: str) -> list[str]:
        """Normalise the text and split it into words. User-defined pieces become separate words (leftmost-longest)."""
        normalised = self.normalize(text)
        if not self.reserved_ids:
            return self.words.findall(normalised)
        parts = self.reserved.split(normalised)
        return [
            word
            for part in parts
            for word in (
                [part] if part in self.reserved_ids else self.words.findall(part)
            )
        ]

    def _merges(self, piece: int) -> list[tuple[str, str, float]]:
        """Return the BPE merge steps for a piece, each as (first symbol, last symbol, priority of the next merge)."""
        symbols, steps = list(self.spelling[piece]), []
        while True:
            priorities = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            priority = max(priorities, default=-math.inf)
            steps.append((symbols[0], symbols[-1], priority))
            if priority == -math.inf:
                return steps
            idx = priorities.index(priority)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, previous: int, piece: int) -> bool:
        """Return whether BPE produces two adjacent pieces without merging across their boundary."""
        right = self.merges[piece]
        if right[-1][0] != self.spelling[piece]:
            return False
        if not previous:
            return True
        left, i, j = self.merges[previous], 0, 0
        while True:
            (_, last, left_priority), (first, _, right_priority) = left[i], right[j]
            boundary_priority = self.scores.get(last + first, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)

    def _step_score(self, transition: tuple[int, int]) -> float:
        """Return the score of a (previous piece, piece) transition."""
        if self.is_bpe:
            return 0.0 if self._stay_apart(*transition) else -math.inf
        return self.scores.get(self.spelling[transition[1]], self.unknown_score)

    def _segment(self, words: Iterable[str]) -> Iterator[bytes]:
        """Yield the ids on the Viterbi path of each word, packed as 32-bit integers.

        The lattice is reused for the prefix shared with the previous word, so sorted input is faster.
        """
        children = self.children
        failure = self.failure
        output = self.output
        step_scores = self.step_scores
        min_score = -math.inf
        max_score = 0.0 if self.is_bpe else math.inf
        # One entry per position: (best score, last piece, its relative start offset, its ids, automaton state).
        lattice, previous = [(0.0, 0, 0, b"", 0)], ""
        for word in words:
            if word in self.reserved_ids:
                yield self.reserved_ids[word]
                continue
            prefix_len = min(len(word), len(previous), _SHARED_PREFIX_CHARS)
            while not word.startswith(previous[:prefix_len]):
                prefix_len -= 1
            del lattice[prefix_len + 1 :]
            state, previous = lattice[-1][-1], word
            for char in word[prefix_len:]:
                symbol = char
                while symbol not in children[state]:
                    state, symbol = failure[state], char if state else _UNKNOWN_CHAR
                state = children[state][symbol]
                link, best_score = output[state], min_score
                while link and best_score < max_score:
                    piece, offset, ids, link = link
                    prev_entry = lattice[offset]
                    score = prev_entry[0] + step_scores[prev_entry[1], piece]
                    if score > best_score:
                        best_score = score
                        best_entry = (
                            score,
                            piece,
                            offset,
                            ids or self._fall_back(char),
                            state,
                        )
                lattice.append(best_entry)

            path, end = [], len(word)
            while end:
                _, _, offset, ids, _ = lattice[end]
                path.append(ids)
                end += offset
            yield b"".join(path[::-1])

    def _fall_back(self, char: str) -> bytes:
        return (
            b"".join(map(self.byte_ids.get, char.encode()))
            if self.byte_ids
            else struct.pack("i", self.unknown_id)
        )

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in a batch. Each distinct word in the batch is segmented only once."""
        word_index = defaultdict(count().__next__)
        documents = [
            np.fromiter(map(word_index.__getitem__, self._cut(text)), np.int32)
            for text in texts
        ]
        words = pa.array(list(word_index), pa.large_string())
        order = pc.sort_indices(words).to_numpy()
        word_index.clear()
        segments = pa.array(
            self._segment(words.take(order).to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        segments = segments.take(np.argsort(order))
        for document in documents:
            _, _, packed = segments.take(document).buffers()
            ids = np.frombuffer(packed, np.int32)
            # Without byte fallback, collapse consecutive unknown characters into one unknown piece.
            yield (
                ids
                if self.byte_ids
                else ids[(ids != self.unknown_id) | (np.diff(ids, prepend=-1) != 0)]
            )

    def decode(self, ids: np.ndarray) -> str:
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id
        ).astype(np.intp)
        text = b"".join(self.surfaces[valid_ids].tolist()).decode(errors="replace")
        return text.removeprefix(" ") if self.adds_space else text


def _read_model(model_path: str) -> bytes:
    if os.path.getsize(model_path) > MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to be sent to every executor")
    return Path(model_path).read_bytes()


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    ``model_path`` is a local file on the driver. Texts are never truncated. Null text produces nulls in all three
    columns, and empty text produces no ids. Duplicate rows get the same encoding, and ties between paths go to the
    longer last piece. The round trip fails only where the model is lossy: normalisation, unknown characters without
    byte fallback, or U+2581 being read as a space. Existing columns with the three output names are overwritten; all
    others are preserved.
    """
    model_broadcast = docs.sparkSession.sparkContext.broadcast(_read_model(model_path))

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceModel(model_broadcast.value)
        for batch in batches:
            encodings = model.encode(text.as_py() or "" for text in batch)
            for start in range(0, len(batch), _OUTPUT_BATCH_ROWS):
                texts, encoded = batch.slice(start, _OUTPUT_BATCH_ROWS), list(
                    islice(encodings, _OUTPUT_BATCH_ROWS)
                )
                round_trip = [
                    model.decode(ids) == text
                    for text, ids in zip(texts.to_pylist(), encoded)
                ]
                yield pa.StructArray.from_arrays(
                    [encoded, round_trip], ["ids", "round_trip"], mask=texts.is_null()
                )

    encoding = F.col("token_ids")
    return docs.withColumn(
        "token_ids", encode_texts(F.col("text").cast("string"))
    ).withColumns(
        {
            "token_ids": encoding["ids"],
            "n_tokens": F.array_size(encoding["ids"]),
            "round_trip": encoding["round_trip"],
        }
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting any existing column of that name.

    A null array decodes to null and an empty array to an empty string. Control ids are skipped, null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = encoded.sparkSession.sparkContext.broadcast(
        _read_model(model_path)
    )

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = SentencePieceModel(model_broadcast.value)
        for batch in batches:
            for start in range(0, len(batch), _OUTPUT_BATCH_ROWS):
                id_lists = batch.slice(start, _OUTPUT_BATCH_ROWS).to_numpy(
                    zero_copy_only=False
                )
                yield pa.array(
                    [None if ids is None else model.decode(ids) for ids in id_lists],
                    pa.string(),
                )

    return encoded.withColumn("text", decode_ids("token_ids"))


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document and check that its ids decode to its text. The default model is read from TOKENIZER_DIR."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    docs = repartition_small_scan(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        "doc_id",
    )
    return encode(docs, model_path).drop("text")
