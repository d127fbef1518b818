"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.arrays import Ragged, sizes_to_offsets
from tillcast.llm.words import WordCache

ID_TYPE = np.dtype("<u4")
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Matches a run of Latin-1 letters and an optional suffix that starts with a non-letter ASCII character.
_PLAIN_WORD = (
    rf"(?s)^(?P<letters>[{_LETTERS}]+)(?P<rest>[^A-Za-z\x{{80}}-\x{{10FFFF}}].*)?$"
)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer definition, shipped to executors with each task, and the end-of-example token id.

    Set `by_word` if the tokenizer discards whitespace and tokenises each run of letters independently. Each distinct
    word is then encoded once per task, which produces the same ids many times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str, end_id: int, by_word: bool = False) -> "Vocabulary":
        return cls(Path(path).read_text("utf-8"), end_id, by_word)

    def encoder(self) -> Callable[[pa.Array], Ragged]:
        """Return a function that encodes texts to token ids without adding special tokens. Null texts yield no ids."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return (
            WordCache(_make_word_encoder(tokenizer))
            if self.by_word
            else lambda texts: _encode(tokenizer, texts)
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> Ragged:
    rows = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts.to_pylist()
    ]
    return Ragged(
        np.fromiter(chain.from_iterable(rows), ID_TYPE),
        sizes_to_offsets([len(row) for row in rows]),
    )


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], Ragged]:
    """Build a word encoder that passes plain runs of letters directly to the tokenizer's model.

    This bypasses normalisation and pre-tokenisation, which account for most of the encoding time.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    normalizer = tokenizer.normalizer
    tokenize = tokenizer.model.tokenize
    translation_table = {
        ord(letter): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(letter))[
            0
        ][0]
        for letter in _LETTERS
    }

    def encode_letters(runs: pa.Array) -> Ragged:
        ids, offsets = [], [0]
        for run in runs.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(run.translate(translation_table))]
            offsets.append(len(ids))
        return Ragged(np.array(ids, ID_TYPE), np.array(offsets))

    def encode_words(words: pa.Array) -> Ragged:
        letters, suffixes = pc.extract_regex(words, _PLAIN_WORD).flatten()
        letters = letters.fill_null("").dictionary_encode()
        suffixes = pc.coalesce(suffixes, words).dictionary_encode()
        encoded_parts = encode_letters(letters.dictionary).followed_by(
            _encode(tokenizer, suffixes.dictionary)
        )
        interleaved_indices = np.stack(
            [
                letters.indices.to_numpy(),
                len(letters.dictionary) + suffixes.indices.to_numpy(),
            ],
            axis=1,
        )
        ids = encoded_parts.take(interleaved_indices.ravel())
        return Ragged(ids.values, ids.offsets[::2])

    return encode_words
