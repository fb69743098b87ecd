"""SentencePiece encoding and decoding using Viterbi search over an Aho-Corasick automaton.

The automaton scans each word once. At each position it follows its output links to find every piece that ends
there, and each match is a candidate for the best score at that position.

In a unigram model, a piece's score is its log probability. In a BPE model, scores are only merge ranks, so summing
them would produce different token IDs than the model was trained on. However, a segmentation matches BPE if and only
if every adjacent pair of pieces, re-encoded in isolation, yields the same pair (van Antwerpen and Neubeck, 2024).
BPE transitions therefore score 0 if valid and -inf otherwise, and the same search finds the only valid path.
"""

import math
import re
from array import array
from collections import deque
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import chain, filterfalse, pairwise

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wellspark.llm.batches import (
    cache_per_worker,
    with_computed_columns,
    with_computed_columns_batched,
)
from wellspark.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Cache limits per Python worker: total characters of cached words, and number of piece pairs. About 100 MB combined.
REMEMBERED_CHARACTERS = 3_000_000
PAIR_CACHE_SIZE = 250_000
MAX_SHARED_PREFIX_LENGTH = 32


class _AutomatonState:
    """A trie node for a piece prefix. ``failure`` links to its longest proper suffix that is also in the trie.

    ``output`` is the longest piece ending at this state, as ``(piece, length, score, next shorter output)``.
    """

    __slots__ = ("children", "failure", "output")

    def __init__(self) -> None:
        self.children = {}
        self.failure = None
        self.output = None


def _build_automaton(scores: Mapping[str, float]) -> _AutomatonState:
    root = _AutomatonState()
    for piece in scores:
        state = root
        for character in piece:
            state = state.children.get(character) or state.children.setdefault(
                character, _AutomatonState()
            )
    queue = deque([("", root)])
    while queue:
        prefix, parent = queue.popleft()
        for character, state in parent.children.items():
            suffix, text = parent.failure, prefix + character
            while suffix and character not in suffix.children:
                suffix = suffix.failure
            state.failure = suffix.children[character] if suffix else root
            suffix_output = state.failure.output
            state.output = (
                (text, len(text), scores[text], suffix_output)
                if text in scores
                else suffix_output
            )
            queue.append((text, state))
    return root


def _build_word_pattern(pieces: Collection[str], alphabet: set[str]) -> str:
    """Build a pre-tokenization regex that splits text into words at boundaries no piece can span.

    Each word's characters are either all in the alphabet or all out of vocabulary.
    """

    def build_char_class(characters: Iterable[str]) -> str:
        return f"[{re.escape(''.join(sorted(characters)))}]"

    oov_pattern = f"[^{build_char_class(alphabet)[1:]}+"
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        return f"{build_char_class(alphabet)}+|{oov_pattern}"
    alnum_chars = set(filter(str.isalnum, alphabet))
    chars_after_alnum = {
        right
        for piece in pieces
        for left, right in pairwise(piece)
        if left in alnum_chars
    }
    alnum_pattern = f"{build_char_class(alnum_chars)}++(?!{build_char_class(alnum_chars | chars_after_alnum)})"
    return f"{SPACE_MARK}*(?:{alnum_pattern}|{build_char_class(alphabet - {SPACE_MARK})}+)|{SPACE_MARK}+|{oov_pattern}"


class PieceCodec:
    """Encoder and decoder for a serialized unigram or BPE model."""

    def __init__(self, model_proto: bytes) -> None:
        # The sentencepiece library is only used to parse the model and apply its normalisation rules.
        self._model = SentencePieceProcessor(model_proto=model_proto)
        all_ids = range(self._model.vocab_size())
        special_checks = (
            self._model.is_control,
            self._model.is_unknown,
            self._model.is_byte,
            self._model.is_unused,
        )
        self._ids = {
            self._model.id_to_piece(i): i
            for i in all_ids
            if not any(check(i) for check in special_checks)
        }
        self._scores = {
            piece: self._model.get_score(i) for piece, i in self._ids.items()
        }
        self._alphabet = {piece for piece in self._ids if len(piece) == 1}
        self._surfaces = {i: self._surface(i) for i in all_ids}
        self._byte_ids = {
            self._surfaces[i][0]: i for i in all_ids if self._model.is_byte(i)
        }
        self._adds_space = self._model.normalize("a").startswith(SPACE_MARK)

        self._unigram = _is_unigram(self._model)
        self._root = _build_automaton(
            self._scores if self._unigram else dict.fromkeys(self._scores, 0.0)
        )
        self._may_be_neighbours = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        self._words = re.compile(_build_word_pattern(self._ids, self._alphabet)).findall
        self._word_ids: dict[str, bytes] = {}
        self._remembered_characters = 0

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the token IDs of each text's best segmentation, caching the result for each distinct word."""
        words_per_text = [self._words(self._model.normalize(text)) for text in texts]
        if self._remembered_characters > REMEMBERED_CHARACTERS:
            self._word_ids, self._remembered_characters = {}, 0
        uncached = sorted(
            set(
                filterfalse(
                    self._word_ids.__contains__, chain.from_iterable(words_per_text)
                )
            )
        )
        self._word_ids.update(
            (word, array("i", ids).tobytes())
            for word, ids in zip(uncached, self._best_paths(uncached))
        )
        self._remembered_characters += sum(map(len, uncached))
        return [
            np.frombuffer(b"".join(map(self._word_ids.__getitem__, words)), np.intc)
            for words in words_per_text
        ]

    def decode(self, ids: Sequence[int | None]) -> str:
        """Decode token IDs to text."""
        get_surface = self._surfaces.get
        unk_surface = self._surfaces[self._model.unk_id()]
        text = b"".join([get_surface(i, unk_surface) for i in ids]).decode(
            errors="replace"
        )
        return text.removeprefix(" ") if self._adds_space else text

    def _surface(self, piece_id: int) -> bytes:
        piece = self._model.id_to_piece(piece_id)
        if self._model.is_byte(piece_id):
            return bytes.fromhex(piece[3:-1])
        if self._model.is_unknown(piece_id):
            return " ⁇ ".encode()
        return (
            b""
            if self._model.is_control(piece_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    def _best_paths(self, words: Sequence[str]) -> Iterator[list[int]]:
        """Run Viterbi search on sorted words, reusing the state for any prefix shared with the previous word."""
        is_unigram = self._unigram
        is_valid_pair = self._may_be_neighbours
        prefix = ""
        states = [self._root]
        best_scores = [0.0]
        last_pieces = [""]
        for word in words:
            if word[0] not in self._alphabet:
                yield (
                    [self._byte_ids[byte] for byte in word.encode()]
                    if self._byte_ids
                    else [self._model.unk_id()]
                )
                continue
            while not word.startswith(prefix):
                prefix = prefix[:-1]
            num_reusable = len(prefix) + 1
            del (
                states[num_reusable:],
                best_scores[num_reusable:],
                last_pieces[num_reusable:],
            )
            state = states[-1]
            for character in word[len(prefix) :]:
                while character not in state.children:
                    state = state.failure
                state = state.children[character]
                best_score, output = -math.inf, state.output
                # Scores are never positive, so stop early once the best score reaches 0.
                while output and best_score < 0.0:
                    piece, length, score, output = output
                    score += best_scores[-length]
                    if score > best_score and (
                        is_unigram or is_valid_pair(last_pieces[-length], piece)
                    ):
                        best_score, last_piece = score, piece
                states.append(state)
                best_scores.append(best_score)
                last_pieces.append(last_piece)
            prefix = word[:MAX_SHARED_PREFIX_LENGTH]
            yield self._trace_back(last_pieces)

    def _trace_back(self, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(last_pieces) - 1
        while piece := last_pieces[end]:
            ids.append(self._ids[piece])
            end -= len(piece)
        return ids[::-1]

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE-encoding the concatenated pieces yields the same pieces. ``prev_piece`` may be empty."""
        symbols = list(prev_piece + piece)
        while merge_candidates := [
            (-self._scores[left + right], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._scores
        ]:
            _, index = min(merge_candidates)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, as the library does not expose the model type."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False


def encode_documents(docs_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, the SentencePiece encoding of ``text``, and ``lossless``, whether the text round-trips.

    Null text yields null in both columns, and empty text yields no tokens. Out-of-vocabulary characters use byte
    fallback, or the unknown piece if the model has no byte pieces. Encoding is lossy if normalisation changes the
    text or it contains a literal U+2581, which SentencePiece treats as a space. User-defined symbols are treated
    as regular pieces. Ties between paths are broken in favour of the longer final piece.

    Rows are encoded independently, without truncation or a shuffle. Duplicate rows are preserved, and empty input
    returns an empty DataFrame.
    """
    get_codec = cache_per_worker(
        docs_df.sparkSession, PieceCodec, read_vocabulary(model_path, DEFAULT_MODEL)
    )

    def encode_batch(texts: list[str | None]) -> Iterator[tuple]:
        for text, ids in zip(texts, get_codec().encode(text or "" for text in texts)):
            yield (
                (None, None)
                if text is None
                else (ids, get_codec().decode(ids.tolist()) == text)
            )

    return with_computed_columns_batched(
        docs_df, ["text"], encode_batch, "token_ids array<int>, lossless boolean"
    )


def decode_documents(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, which is null where ``token_ids`` is null.

    Control tokens are skipped, null or out-of-vocabulary IDs decode to the unknown piece, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    get_codec = cache_per_worker(
        encoded_df.sparkSession, PieceCodec, read_vocabulary(model_path, DEFAULT_MODEL)
    )
    return with_computed_columns(
        encoded_df,
        ["token_ids"],
        lambda ids: (None if ids is None else get_codec().decode(ids),),
        "text string",
    )
