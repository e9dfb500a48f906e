"""Array-based representation of a SentencePiece model's vocabulary."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from paysieve.llm.batches import to_binary_array, from_binary_array

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """SentencePiece vocabulary indexed by piece id.

    Attributes:
        spellings: the bytes of each piece, with space markers replaced by spaces; empty for control pieces.
        log_weights: the log probability of each piece.
        text_ids: the ids of the regular pieces, which are matched against text.
        byte_ids: the ids of the 256 byte fallback pieces, used for input that no regular piece covers.
        adds_space: whether the model prepends a space to every text.
    """

    spellings: pa.Array
    log_weights: np.ndarray
    text_ids: np.ndarray
    byte_ids: np.ndarray
    adds_space: bool

    @classmethod
    def load(cls, model_path: str | None = None) -> Vocabulary:
        """Load a model with byte fallback, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

        Unigram scores are already log probabilities. BPE scores are only ranks, so they are converted to
        probabilities using Zipf's law.
        """
        if not model_path and "TOKENIZER_DIR" not in os.environ:
            raise FileNotFoundError(
                f"Give a model's path, or set TOKENIZER_DIR to the folder with {DEFAULT_MODEL}."
            )
        path = (
            Path(model_path)
            if model_path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        model = sentencepiece.SentencePieceProcessor(model_proto=path.read_bytes())
        ids = range(model.get_piece_size())
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, byte_ids.tolist())):
            raise ValueError(
                f"The model {path} has no byte fallback, so it cannot encode every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_ids = np.array(
            [i for i in ids if not any(is_special(i) for is_special in special_checks)]
        )

        piece_bytes = [b""] * len(ids)
        for i in text_ids.tolist():
            piece_bytes[i] = model.id_to_piece(i).replace(_SPACE_MARKER, " ").encode()
        for byte, i in enumerate(byte_ids):
            piece_bytes[i] = bytes([byte])

        scores = np.array([model.get_score(i) for i in text_ids.tolist()])
        if (scores == scores.round()).all():
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        log_weights = np.full(len(ids), scores.min())
        log_weights[text_ids] = scores
        adds_space = model.normalize("a").startswith(_SPACE_MARKER)
        return cls(
            pa.array(piece_bytes, pa.large_binary()),
            log_weights,
            text_ids,
            byte_ids,
            adds_space,
        )

    def prepared(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and bytes of `texts` for tokenization, adding a leading space if the model uses one."""
        offsets, data = from_binary_array(texts)
        if not self.adds_space:
            return offsets, data
        is_nonempty = np.diff(offsets) > 0
        return offsets + np.append(0, np.cumsum(is_nonempty)), np.insert(
            data, offsets[:-1][is_nonempty], ord(" ")
        )

    def spell(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode lists of piece ids to text bytes, inverting any tokenization of the output of `prepared`."""
        piece_offsets, data = from_binary_array(self.spellings.take(ids))
        offsets = piece_offsets[offsets]
        if self.adds_space:
            has_space = (np.diff(offsets) > 0) & (
                np.append(data, 0)[offsets[:-1]] == ord(" ")
            )
            offsets, data = offsets - np.append(0, np.cumsum(has_space)), np.delete(
                data, offsets[:-1][has_space]
            )
        return to_binary_array(offsets, data)


@dataclass(frozen=True)
class PieceTrie:
    """Byte-level double-array trie for vectorized matching of pieces at many positions.

    The child of `node` for a byte is `bases[node] + byte`, provided that `parents` at that index equals `node`.
    Node 0 is the root.

    Attributes:
        pieces: the id of the piece that ends at each node, or -1.
        joins: for each byte pair, whether any piece contains it. Every tokenization splits the pairs that none does.
    """

    bases: np.ndarray
    parents: np.ndarray
    pieces: np.ndarray
    joins: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> PieceTrie:
        ids = dict(
            zip(
                vocabulary.spellings.take(vocabulary.text_ids).to_pylist(),
                vocabulary.text_ids.tolist(),
            )
        )
        children: dict[bytes, set[int]] = {}
        joins = np.zeros((256, 256), bool)
        for piece in ids:
            for length, byte in enumerate(piece):
                children.setdefault(piece[:length], set()).add(byte)

        nodes, bases, next_free = {b"": 0}, {}, 256
        for prefix, next_bytes in sorted(children.items()):
            bases[nodes[prefix]] = base = next_free - min(next_bytes)
            nodes.update({prefix + bytes([byte]): base + byte for byte in next_bytes})
            next_free = base + max(next_bytes) + 1
            if prefix:
                joins[prefix[-1], list(next_bytes)] = True

        trie = cls(
            *(np.full(next_free + 256, fill, np.int32) for fill in (0, -1, -1)),
            joins.ravel(),
        )
        trie.bases[list(bases)] = list(bases.values())
        trie.parents[list(nodes.values())[1:]] = [
            nodes[path[:-1]] for path in nodes if path
        ]
        trie.pieces[[nodes[piece] for piece in ids]] = list(ids.values())
        return trie

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start positions and ids of the pieces in `data` for each length from 1, within `max_lengths`."""
        by_length = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(positions):
            children = self.bases.take(nodes) + data.take(positions + len(by_length))
            exists = self.parents.take(children) == nodes
            pieces = self.pieces.take(children)
            matched = np.flatnonzero(exists & (pieces >= 0))
            by_length.append((positions.take(matched), pieces.take(matched)))
            active = np.flatnonzero(
                exists & (max_lengths.take(positions) > len(by_length))
            )
            positions = positions.take(active)
            nodes = children.take(active)
        return by_length
