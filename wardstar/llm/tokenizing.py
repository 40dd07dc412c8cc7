"""Encode text as token ids using a Hugging Face `tokenizers` JSON file."""

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from wardstar.llm.arrays import from_binary_array
from wardstar.llm.memo import ChunkCache
from wardstar.llm.words import LATIN_SYMBOLS_LEAD_BYTE, WHITESPACE, build_byte_mask

_IDS = pa.list_(pa.int32())
_CHUNKS_PER_BATCH = 512

# Whitespace outside Latin-1 takes three bytes in UTF-8, with a lead byte in this range.
_UNICODE_SPACE_LEAD_BYTES = 0xE1, 0xE3
_LETTERS = build_byte_mask(string.ascii_letters)

# An optional space then Latin or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+$"

# Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
_VISIBLE = np.array(
    [chr(byte).isprintable() and chr(byte) != " " for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)
).astype("<u2")


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether a word's token ids are always independent of the surrounding text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(token.content.split() == [token.content] for token in added_tokens)
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


class TextEncoder:
    """Produces the same ids as `tokenizers` does on whole texts, without adding special tokens.

    With a byte-level vocabulary, results are cached so each distinct word is tokenized only once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        added_token_chars = "".join(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._closes_word = WHITESPACE | (
            build_byte_mask(string.punctuation) & ~build_byte_mask(added_token_chars)
        )
        self._by_words = _encodes_words_independently(self._tokenizer)
        self._memo = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_words:
            return self._encode_whole(texts)
        data, offsets = from_binary_array(texts)
        return self._memo.encode(data, offsets, self._word_ends(data))

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Mark punctuation after a letter, and whitespace known to follow non-whitespace."""
        positions = np.flatnonzero(self._closes_word.take(data))
        lookbehind = [
            data.take(positions - distance, mode="clip") for distance in range(4)
        ]
        maybe_unicode_space = (lookbehind[3] >= _UNICODE_SPACE_LEAD_BYTES[0]) & (
            lookbehind[3] <= _UNICODE_SPACE_LEAD_BYTES[1]
        )
        follows_non_space = (
            (lookbehind[1] > ord(" "))
            & (lookbehind[2] != LATIN_SYMBOLS_LEAD_BYTE)
            & ~maybe_unicode_space
        )
        is_boundary = np.zeros(len(data), bool)
        is_boundary[positions] = _LETTERS.take(lookbehind[1]) | (
            WHITESPACE.take(lookbehind[0]) & follows_non_space
        )
        return is_boundary

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, _IDS)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode words that need no pre-tokenization directly with the model, which is 3x faster."""
        data, offsets = from_binary_array(words)
        mapped_text = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        bounds = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        tokens = (
            tokenize(mapped_text[start:end]) for start, end in zip(bounds, bounds[1:])
        )
        return pa.array([[token.id for token in word] for word in tokens], _IDS)

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        chunks_by_encoder = {
            self._encode_whole: chunks.filter(~is_plain),
            self._encode_plain: chunks.filter(is_plain),
        }
        encoded_batches = [
            encode(group.slice(start, _CHUNKS_PER_BATCH))
            for encode, group in chunks_by_encoder.items()
            for start in range(0, len(group), _CHUNKS_PER_BATCH)
        ]
        positions = (
            np.where(
                is_plain, np.cumsum(is_plain) + np.sum(~is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(encoded_batches).take(positions)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return TextEncoder(definition)
