"""Parse a SentencePiece model file and rebuild it with components from the ``tokenizers`` library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Protobuf enum values for piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_MARKER_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(data[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, offset + index + 1
    raise ValueError("not a SentencePiece model: a number does not end")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if length is None or offset + length > len(message):
                raise ValueError(
                    "not a SentencePiece model: a field is cut off or of an unknown type"
                )
            value = message[offset : offset + length]
            offset = offset + length
        yield field_number, value


def disable_normaliser(serialized: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised and has its dummy prefix.

    The overrides are appended because protobuf uses the last value of a duplicated field.
    """
    overrides = bytes(
        [8 * _CHARACTER_MAP + 2, 0, 8 * _DUMMY_PREFIX, 0, 8 * _SQUEEZE_SPACES, 0]
    )
    return serialized + bytes([8 * _NORMALISER + 2, len(overrides)]) + overrides


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings needed for encoding and decoding. A piece's id is its index in ``pieces``."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model that prefixes words with the space marker. Raise ``ValueError`` otherwise."""
        fields = list(_fields(serialized))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normaliser = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER)
        )
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        if UNKNOWN not in kinds or algorithm not in (UNIGRAM, BPE):
            raise ValueError("not a unigram or BPE SentencePiece model")
        if trainer.get(_MARKER_AS_SUFFIX) or not normaliser.get(_ESCAPE_SPACES, True):
            raise ValueError(
                "only models that put the space marker before words are supported"
            )
        return cls(
            pieces=[piece[_TEXT].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            algorithm=algorithm,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normaliser.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        )

    @property
    def splits_at_words(self) -> bool:
        """Whether words can be encoded independently, because no piece spans a word and the following space."""
        return not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in self.pieces
        )

    def normaliser(self) -> normalizers.Normalizer | None:
        """Build a normaliser from the character map and whitespace rules, or return None if the model has neither."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps += [
                normalizers.Replace(Regex(" {2,}"), " "),
                normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), ""),
            ]
        return normalizers.Sequence(steps) if steps else None

    def _merges(self) -> list[tuple[str, str]]:
        """Return all BPE merges, in descending order of the merged piece's score.

        SentencePiece breaks ties from the left, so merges with a longer left piece take priority.
        """
        scores = {
            piece: score
            for piece, score, kind in zip(self.pieces, self.scores, self.kinds)
            if kind == NORMAL
        }
        splits = sorted(
            (-score, -split, piece)
            for piece, score in scores.items()
            for split in range(1, len(piece))
        )
        pairs = (
            (piece[:-negated_split], piece[-negated_split:])
            for _, negated_split, piece in splits
        )
        return [
            (left, right) for left, right in pairs if left in scores and right in scores
        ]

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalised and has its dummy prefix."""
        # Metaspace replaces every space, so a token with a trailing space can never match the input.
        masked_kinds = (UNKNOWN, CONTROL, UNUSED)
        tokens = [
            f"{piece} " if kind in masked_kinds else piece
            for piece, kind in zip(self.pieces, self.kinds)
        ]
        unk_id = self.kinds.index(UNKNOWN)
        if self.algorithm == BPE:
            vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
            model = models.BPE(
                vocabulary,
                self._merges(),
                unk_token=tokens[unk_id],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        else:
            model = models.Unigram(
                list(zip(tokens, self.scores)), unk_id, self.byte_fallback
            )
        steps = [
            pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
        ]
        if self.algorithm == UNIGRAM and self.byte_fallback:
            # Byte pieces cannot be renamed, so split a literal "<0xNN>" after "<0" to prevent it from matching one.
            steps.append(
                pre_tokenizers.Split(
                    Regex("<0(?=x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        if symbols := [
            piece
            for piece, kind in zip(self.pieces, self.kinds)
            if kind == USER_DEFINED
        ]:
            tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
            tokenizer.add_tokens(
                [AddedToken(symbol, normalized=True) for symbol in symbols]
            )
        return tokenizer

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        overrides = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else overrides.get(kind, piece.replace(SPACE_MARKER, " ").encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]
