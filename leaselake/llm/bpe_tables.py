"""Lookup tables and a backtracking encoder for a byte-level BPE vocabulary.

The encoder relies on a result from van Antwerpen and Neubeck (2024): a token sequence is the BPE
encoding of its bytes if and only if every adjacent pair is the BPE encoding of that pair's bytes.
"""

import json
import re
import sys
from collections.abc import Callable, Iterable
from itertools import groupby

import ahocorasick
import numpy as np

from leaselake.llm.words import lengths_to_offsets, concat_ranges

# Bytes stored unescaped in byte-level tokenizer files; the rest map to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Pre-tokenization regex that splits text before merging: L is letters, N digits, S whitespace.
_PRETOKENIZE_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASS_PATTERNS = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

_MAX_CACHE_ENTRIES = 250_000
_MAX_CACHE_KEY_LENGTH = 64


class Vocabulary:
    """Lookup tables parsed from a byte-level BPE `tokenizers` JSON file.

    Internally, tokens are identified by rank: the byte value, or 256 plus the merge index.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_config(config)
        model = config["model"]
        escaped_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        unescape_table = {0x100 + i: byte for i, byte in enumerate(escaped_bytes)}

        self.spellings = [chr(byte) for byte in range(256)]
        self.parts: list[tuple[int, int] | None] = [None] * 256
        ranks = {token: rank for rank, token in enumerate(self.spellings)}
        for merge in model["merges"]:
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (part.translate(unescape_table) for part in pair)
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"merge {merge!r} doesn't make a new token of two earlier ones"
                )
            ranks[left + right] = len(self.spellings)
            self.spellings.append(left + right)
            self.parts.append((ranks[left], ranks[right]))
        self.merges = {pair: rank for rank, pair in enumerate(self.parts) if pair}

        ids = {
            token.translate(unescape_table): token_id
            for token, token_id in model["vocab"].items()
        }
        self.ids = [ids[token] for token in self.spellings]
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}

        bytes_by_id = {
            token_id: token.encode("latin-1") for token, token_id in ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.added.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._offsets = lengths_to_offsets([len(token) for token in token_bytes])
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)

        char_classes = _build_character_classes()
        self.any_pieces = _compile_pretokenize_pattern(char_classes, sys.maxunicode)
        self.basic_pieces = _compile_pretokenize_pattern(char_classes, 0xFFFF)

    def stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the two tokens' boundary.

        Undoes the merges that built both tokens in reverse order. At each step, the two tokens at
        the boundary must not have a merge of their own that would have been applied earlier.
        """
        while self.merges.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self.parts[left][1]
            else:
                # Rank ties go to the leftmost merge, which is the one across the boundary.
                rank_limit = right + 1
                right = self.parts[right][0]
        return False

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self._offsets) - 2
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids).astype(np.intp)
        starts = self._offsets[ids]
        text_bytes = self._bytes[concat_ranges(starts, self._offsets[ids + 1] - starts)]
        return text_bytes.tobytes().decode(errors="replace")


class _MemoCache(dict):
    """Memoization cache that computes values on first access and is cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class Encoder:
    """BPE encoder using an Aho-Corasick automaton and a lazy cache of token pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._lengths = [len(token) for token in vocabulary.spellings]
        self._packed = [token_id.to_bytes(4, "little") for token_id in vocabulary.ids]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        reachable = set()
        for rank, parts in enumerate(vocabulary.parts):
            if not parts or (
                reachable.issuperset(parts) and vocabulary.stay_apart(*parts, rank)
            ):
                reachable.add(rank)
                self._automaton.add_word(vocabulary.spellings[rank], rank)
        self._automaton.make_automaton()
        self._compatible = _MemoCache(lambda pair: vocabulary.stay_apart(*pair))
        self._pieces = _MemoCache(self._encode_piece)
        added_pattern = "|".join(
            map(re.escape, sorted(vocabulary.added, key=len, reverse=True))
        )
        self._added = re.compile(f"({added_pattern or '(?!)'})")

    def encode(self, text: str) -> bytes:
        """Encode text as token IDs packed into little-endian unsigned 32-bit integers."""
        vocabulary, packed = self._vocabulary, []
        is_bmp_only = not _NON_BMP_PATTERN.search(text)
        pattern = vocabulary.basic_pieces if is_bmp_only else vocabulary.any_pieces
        for i, segment in enumerate(self._added.split(text)):
            if i % 2:
                packed.append(vocabulary.added[segment].to_bytes(4, "little"))
            else:
                packed.extend(map(self._pieces.__getitem__, pattern.findall(segment)))
        return b"".join(packed)

    def _encode_piece(self, piece: str) -> bytes:
        """Greedily pick the longest token compatible with the previous one, backtracking as needed.

        Each prefix has exactly one valid encoding, so there is only one path to each position. Each
        match is therefore tried at most once, and the runtime is linear in the piece's length.
        """
        byte_chars = piece.encode().decode("latin-1")
        lengths = self._lengths
        candidates: list[list[int]] = [[] for _ in byte_chars]
        for last_pos, token in self._automaton.iter(byte_chars):
            candidates[last_pos + 1 - lengths[token]].append(token)

        tokens, pos = [], 0
        while pos < len(byte_chars):
            if not candidates[pos]:
                pos -= lengths[tokens.pop()]
                continue
            token = candidates[pos].pop()
            if not tokens or self._compatible[tokens[-1], token]:
                tokens.append(token)
                pos += lengths[token]
        return b"".join(map(self._packed.__getitem__, tokens))


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affix or dropout"
        )


def _build_character_classes() -> dict[str, str]:
    """Return the characters in each class, using the Unicode version `tokenizers` was built with.

    Python uses a different Unicode version and would split recently added letters differently.
    """
    from tokenizers import Regex, normalizers

    all_chars = "".join(map(chr, range(0xD800))) + "".join(
        map(chr, range(0xE000, 0x110000))
    )
    blocks = [all_chars[i : i + 0x10000] for i in range(0, len(all_chars), 0x10000)]
    return {
        name: "".join(
            map(normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str, blocks)
        )
        for name, pattern in _CHAR_CLASS_PATTERNS.items()
    }


def _compile_pretokenize_pattern(
    char_classes: dict[str, str], max_code_point: int
) -> re.Pattern:
    """Compile the regex for text up to `max_code_point`. Within the BMP, `re` uses fast bitmaps."""
    class_ranges = {
        name: _to_regex_ranges(
            point for point in map(ord, chars) if point <= max_code_point
        )
        for name, chars in char_classes.items()
    }
    return re.compile(_PRETOKENIZE_TEMPLATE.format(**class_ranges))


def _to_regex_ranges(code_points: Iterable[int]) -> str:
    runs = (
        list(run)
        for _, run in groupby(enumerate(code_points), lambda pair: pair[1] - pair[0])
    )
    return "".join(f"\\U{run[0][1]:08x}-\\U{run[-1][1]:08x}" for run in runs)
