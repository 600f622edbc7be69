"""Encode text as token ids using a pretrained ``tokenizers`` vocabulary file."""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_VOCAB_FILE = "word_bpe_49k.json"

# A worker's token cache is cleared when it reaches either the word or the byte limit.
_WORDS_PER_GENERATION = 2_000_000
_BYTES_PER_GENERATION = 64 << 20
_SLOTS_PER_WORD = 4

# A plain word consists of these letters, with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_ONLY_LETTERS = re.compile(f"[{_LETTERS}]+")

# The fast path is enabled only if it encodes this text to the same ids as the full tokenizer.
_PROBE_TEXT = " ".join(
    [" One two,  it's\n\n3 4\t(five) . six\r\n", _LETTERS + _PUNCTUATION, *_LETTERS]
    + [f"Word{mark}" for mark in _PUNCTUATION]
).encode()


def default_vocab_path() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCAB_FILE)


class Encoder:
    """Encodes texts as token ids, packed into bytes as ``dtype`` values.

    If the tokenizer encodes each word independently, as the default one does, a much faster path is
    used: token ids are kept in a bounded per-word cache, and plain words are passed directly to the
    model. Broadcast the encoder so that workers reuse the cache across tasks and executors do not
    need a copy of the vocabulary file.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json
        self._words = tokenizer = _PackedTokenizer(Tokenizer.from_str(tokenizer_json))
        self.dtype = tokenizer.dtype
        self.pack = tokenizer.pack
        self._memory = _TokenCache(tokenizer.single)
        self._takes_shortcuts = self._word_by_word(pa.array([_PROBE_TEXT])) == [
            tokenizer.whole(_PROBE_TEXT)
        ]

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        return cls(Path(path).read_text(encoding="utf-8"))

    def __reduce__(self) -> tuple:
        return type(self), (self._definition,)

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        """Return the packed token ids of each text, without truncation or added special tokens."""
        if self._takes_shortcuts:
            return self._word_by_word(texts)
        return [self._words.whole(text) for text in texts.to_pylist()]

    def _word_by_word(self, texts: pa.BinaryArray) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string(), safe=False))
        dict_encoded = words.values.view(pa.binary()).dictionary_encode()
        stems, punctuation = _split_trailing_punctuation(
            dict_encoded.dictionary.view(pa.string())
        )
        ids_per_word = pc.binary_join_element_wise(
            *map(self._memory.recall, (stems, punctuation)), b""
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids_per_word.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()


def _split_trailing_punctuation(
    words: pa.StringArray,
) -> tuple[pa.BinaryArray, pa.BinaryArray]:
    """Split plain words into stems and trailing punctuation. Other words become stems unchanged."""
    is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
    stems = pc.if_else(is_plain, pc.ascii_rtrim(words, _PUNCTUATION), words)
    punctuation = pc.utf8_ltrim(pc.if_else(is_plain, words, ""), _LETTERS)
    return stems.view(pa.binary()), punctuation.view(pa.binary())


class _TokenCache:
    """A cache of token ids by word, backed by arrays to use far less memory than a dict.

    Each word hashes to a slot that points to the latest entry stored there. Lookups compare that
    entry with the word, so a hash collision only causes a cache miss.
    """

    def __init__(self, encode_word: Callable[[bytes], bytes]) -> None:
        self._compute = encode_word
        self._forget()

    def recall(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each word, encoding and caching any misses."""
        cache_bytes = self._words.nbytes + self._ids.nbytes
        if (
            len(self._words) >= _WORDS_PER_GENERATION
            or cache_bytes >= _BYTES_PER_GENERATION
        ):
            self._forget()
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, unique_words), np.int64, len(unique_words)) % len(
            self._slots
        )
        cache_indices = self._slots[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), dict_encoded.dictionary)
        )
        ids = pa.array(list(map(self._compute, unique_words[misses])), pa.binary())
        start_index = len(self._words)
        self._words = pa.concat_arrays(
            [self._words, dict_encoded.dictionary.take(misses)]
        )
        self._ids = pa.concat_arrays([self._ids, ids])
        cache_indices[misses] = self._slots[slots[misses]] = np.arange(
            start_index, len(self._words)
        )
        return self._ids.take(cache_indices).take(dict_encoded.indices)

    def _forget(self) -> None:
        self._slots = np.zeros(_SLOTS_PER_WORD * _WORDS_PER_GENERATION, np.int32)
        self._words = self._ids = pa.array([b""])


class _PackedTokenizer:
    """A tokenizer wrapper that returns token ids packed into bytes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.dtype = np.dtype("H" if tokenizer.get_vocab_size() < 1 << 16 else "I")
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spelling = {
            ord(letter): self._as_model_sees(letter) for letter in _LETTERS
        }

    def pack(self, ids: Iterable[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def whole(self, text: bytes) -> bytes:
        """Encode a text with the full tokenizer pipeline."""
        decoded = text.decode("utf-8", "replace")
        return self.pack(self._tokenizer.encode(decoded, add_special_tokens=False).ids)

    def single(self, word: bytes) -> bytes:
        """Encode one word, calling the model directly if the word contains only letters."""
        decoded = word.decode("utf-8", "replace")
        if not _ONLY_LETTERS.fullmatch(decoded):
            return self.whole(word)
        tokens = self._model.tokenize(decoded.translate(self._spelling))
        return self.pack(map(attrgetter("id"), tokens))

    def _as_model_sees(self, letter: str) -> str:
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normaliser.normalize_str(letter) if normaliser else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )
