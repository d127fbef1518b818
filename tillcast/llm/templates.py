"""Template matching on case-folded text without punctuation, with a typed slot for each number, name and unit.

A token is a 64-bit hash of its case-folded text, with the token kind in the low bits. Numbers and units can be detected
lexically. Names cannot, since a copy may lowercase them or replace them with ordinary words. Name slots are therefore
inferred only for items, from their own capitalisation, and match any one to three words in a document.

Windows are hashed incrementally, one symbol at a time. Starting from each document token, the search extends every
candidate path for as long as its hash matches a prefix of some item's window.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillcast.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    splitmix64,
)
from tillcast.llm.bloom import BloomFilter
from tillcast.llm.words import WordCache, split_words

WORD, NUMBER, NAME, UNIT = range(4)
KIND_BITS = 3
MAX_NAME_WORDS = 3
# Temporary flag for spelled-out numbers and name-like words, cleared when the full text is canonicalised.
_MARK_BIT = np.uint64(4)
_END_OF_TEXT = _END_OF_WINDOW = 5

_TOKEN = regex.compile(
    r"[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+|\p{L}"
    r"|\d+(?:[.,:/]\d+)*(?i:(?:st|nd|rd|th)\b)?"
    r"|\p{Sc}(?=\d)|(?<=\d)[\p{Sc}%°]",
    regex.VERSION1,
)
# English number words.
_NUMBER_WORDS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion""".split()
)
# Units of length, area, volume, mass, time, speed, money, data, etc. Treated as units only when adjacent to a number.
_UNIT_WORDS = tuple(
    """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile acre hectare ml l milliliter millilitre liter litre cup pint quart gallon mg g kg milligram gram kilogram
    ton tonne ounce oz pound lb second sec minute min hour hr h day week month year mph kph dollar cent euro penny pence
    yen yuan rupee peso usd eur gbp byte kb mb gb tb percent degree watt kw kwh volt joule calorie""".split()
)
# English words that often start a sentence, so capitalisation does not imply a name.
_SENTENCE_STARTERS = tuple(
    """a after an and as at before but by calculate each every find for from given he her his how i if in it its of on
    she suppose that the their then there they this to we what when where which while who why with you""".split()
)


class Canonicaliser:
    """Tokenise texts and flag name-like tokens. Multi-word numbers such as "twenty five" become a single token."""

    def __init__(self):
        self._tokens_of = WordCache(_encode_marked_tokens)

    def __call__(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        tokens = self._tokens_of(texts)
        values = tokens.values & ~_MARK_BIT
        is_marked = tokens.values & _MARK_BIT > 0
        kinds = (values & KIND_BITS).astype(np.uint8)
        prev_kinds = np.roll(kinds, 1)
        next_kinds = np.roll(kinds, -1)
        prev_kinds[tokens.offsets[:-1][tokens.sizes > 0]] = WORD
        next_kinds[tokens.offsets[1:][tokens.sizes > 0] - 1] = WORD
        values[(kinds == UNIT) & (prev_kinds != NUMBER) & (next_kinds != NUMBER)] -= (
            UNIT - WORD
        )
        merge_indices = np.flatnonzero(
            is_marked & (kinds == NUMBER) & (prev_kinds == NUMBER)
        )
        merged_values = np.delete(values, merge_indices)
        np.add.at(
            merged_values,
            merge_indices - np.arange(len(merge_indices)) - 1,
            values[merge_indices] - NUMBER,
        )
        offsets = tokens.offsets - np.searchsorted(merge_indices, tokens.offsets)
        return Ragged(merged_values, offsets), np.delete(
            is_marked & (kinds == WORD), merge_indices
        )


@dataclass(frozen=True)
class ItemWindows:
    """All sliding windows over a set of items, each with its `item`, `start` in that `templates` row, and `width`.

    `paths` holds each window's prefix hashes, one per symbol, followed by its final hash. An `is_literal` window is
    hashed by its actual token values, because it is so short or has so many slots that its template would match almost
    anything.
    """

    templates: Ragged
    item: np.ndarray
    start: np.ndarray
    width: np.ndarray
    is_literal: np.ndarray
    paths: Ragged

    @classmethod
    def of(
        cls,
        tokens: Ragged,
        is_capitalised: np.ndarray,
        width: int,
        min_template_tokens: int,
    ) -> "ItemWindows":
        templates, bounds = _replace_names_with_slots(tokens, is_capitalised)
        widths = np.minimum(templates.sizes, width)
        n_windows = np.where(widths > 0, templates.sizes - widths + 1, 0)
        item = np.arange(len(widths)).repeat(n_windows)
        start = concat_ranges(0, n_windows)
        first, widths, kinds = (
            templates.offsets[item] + start,
            widths[item],
            templates.values & KIND_BITS,
        )
        prefix_counts = (sizes_to_offsets(kinds == kind) for kind in (WORD, NAME))
        n_words, n_names = (
            counts[first + widths] - counts[first] for counts in prefix_counts
        )
        is_literal = (
            (widths < min_template_tokens)
            | (3 * n_words <= widths)
            | (3 * n_names > widths)
        )

        symbols = np.concatenate(
            [tokens.values, np.where(kinds == WORD, templates.values, kinds)]
        )
        symbol_starts = np.where(is_literal, bounds[first], len(tokens.values) + first)
        lengths = np.where(is_literal, bounds[first + widths] - bounds[first], widths)
        offsets = sizes_to_offsets(lengths + 1)
        states = np.zeros(len(item), np.uint64)
        paths = np.zeros(offsets[-1], np.uint64)
        for step in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > step)
            paths[offsets[active] + step] = states[active] = _advance_hash_states(
                states[active], symbols[symbol_starts[active] + step]
            )
        paths[offsets[1:] - 1] = _advance_hash_states(states, _END_OF_WINDOW)
        return cls(
            templates,
            item,
            start,
            widths,
            is_literal,
            Ragged(paths.view(np.int64), offsets),
        )

    @property
    def hashes(self) -> np.ndarray:
        return self.paths.values[self.paths.offsets[1:] - 1]

    @property
    def values(self) -> Ragged:
        indices = concat_ranges(
            self.templates.offsets[self.item] + self.start, self.width
        )
        return Ragged(
            self.templates.values[indices].view(np.int64), sizes_to_offsets(self.width)
        )


def find_matching_windows(
    tokens: Ragged, prefix_filter: BloomFilter
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Ragged]]:
    """Yield the text index, start token, hash and values of windows whose prefix and final hashes all pass the filter.

    A name is represented by its last word. The extent of a name at the edge of a window is unknown, so it matches
    exactly one word.
    """
    values = np.insert(tokens.values, tokens.offsets[1:], 0)
    kinds = np.insert(
        (tokens.values & KIND_BITS).astype(np.uint8), tokens.offsets[1:], _END_OF_TEXT
    )
    slot_kinds = np.where(kinds == WORD, np.uint8(NAME), kinds)
    text_starts = sizes_to_offsets(tokens.sizes + 1)
    positions = np.flatnonzero(kinds != _END_OF_TEXT)
    states = np.zeros(len(positions), np.uint64)
    sources = positions
    backpointers = []
    for step in count():
        literal_states, slot_states = _advance_hash_states(
            states, values[positions]
        ), _advance_hash_states(states, slot_kinds[positions])
        literal_hits, slot_hits = (
            np.flatnonzero(prefix_filter.may_hold(candidates))
            for candidates in (literal_states, slot_states)
        )
        transitions = [
            (literal_hits, literal_states[literal_hits], positions[literal_hits]),
            (slot_hits, slot_states[slot_hits], positions[slot_hits]),
        ]
        name_hits = (
            slot_hits[kinds[positions[slot_hits]] == WORD] if step else slot_hits[:0]
        )
        for lookahead in range(1, MAX_NAME_WORDS):
            name_hits = name_hits[kinds[positions[name_hits] + lookahead] == WORD]
            transitions.append(
                (name_hits, slot_states[name_hits], positions[name_hits] + lookahead)
            )
        hits, states, last_tokens = map(np.concatenate, zip(*transitions))
        backpointers.append((sources[hits], last_tokens))

        final_states = _advance_hash_states(
            states[: len(literal_hits) + len(slot_hits)], _END_OF_WINDOW
        )
        if len(match_indices := np.flatnonzero(prefix_filter.may_hold(final_states))):
            hashes = final_states[match_indices].view(np.int64)
            window_values = []
            for parents, token_indices in reversed(backpointers):
                window_values.insert(
                    0, values[token_indices[match_indices]].view(np.int64)
                )
                match_indices = parents[match_indices]
            text_indices = np.searchsorted(text_starts, match_indices, "right") - 1
            window_values = Ragged(
                np.column_stack(window_values).ravel(),
                len(backpointers) * np.arange(len(match_indices) + 1),
            )
            yield text_indices, match_indices - text_starts[
                text_indices
            ], hashes, window_values
        if not len(sources := np.flatnonzero(kinds[last_tokens + 1] != _END_OF_TEXT)):
            return
        positions = last_tokens[sources] + 1
        states = states[sources]


def _advance_hash_states(states: np.ndarray, symbols: np.ndarray | int) -> np.ndarray:
    return splitmix64(states + symbols)


def _replace_names_with_slots(
    tokens: Ragged, is_capitalised: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the items with each name replaced by a slot, and the original token offset of each template position.

    A name is a short run of capitalised words, none of which also appears in lower case in the same item.
    """
    rows = tokens.row_numbers
    item_word_keys = tokens.values + splitmix64(rows)
    is_name = is_capitalised & ~np.isin(item_word_keys, item_word_keys[~is_capitalised])
    starts, sizes = find_runs(rows, is_name)
    is_name &= np.repeat(sizes <= MAX_NAME_WORDS, sizes)
    is_last = ~is_name
    is_last[starts + sizes - 1] = True
    values = np.where(is_name, tokens.values | NAME, tokens.values)[is_last]
    return Ragged(values, sizes_to_offsets(is_last)[tokens.offsets]), np.append(
        0, np.flatnonzero(is_last) + 1
    )


def _encode_marked_tokens(words: pa.Array) -> Ragged:
    words = pc.utf8_normalize(words, "NFKC")
    is_mixed = pc.invert(
        pc.match_substring_regex(words, r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$")
    )
    mixed_tokens = pa.array(
        [" ".join(_TOKEN.findall(word)) for word in words.filter(is_mixed).to_pylist()],
        words.type,
    )
    tokens_by_word = pc.replace_with_mask(
        pc.ascii_rtrim(words, string.punctuation), is_mixed, mixed_tokens
    )
    raw_tokens = pc.ascii_split_whitespace(
        tokens_by_word.filter(pc.not_equal(tokens_by_word, ""))
    ).flatten()
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(raw_tokens)), "ß", "ss"
    )
    initials = pc.utf8_slice_codeunits(raw_tokens, 0, 1)

    def is_in(word_list) -> np.ndarray:
        return np.asarray(pc.is_in(casefolded, pa.array(word_list)))

    is_number_word = is_in(_NUMBER_WORDS)
    is_unit_symbol = np.asarray(pc.match_substring_regex(initials, r"[\p{Sc}%°]"))
    is_number = is_number_word | np.asarray(pc.utf8_is_decimal(initials))
    is_unit = is_unit_symbol | is_in(
        [*_UNIT_WORDS, *[f"{unit}s" for unit in _UNIT_WORDS]]
    )
    kinds = np.select([is_number, is_unit], [NUMBER, UNIT], WORD).astype(np.uint64)
    is_capitalised = np.asarray(
        pc.and_not(pc.utf8_is_upper(initials), pc.utf8_is_upper(raw_tokens))
    )
    marks = _MARK_BIT * (
        is_number_word | is_capitalised & (kinds == WORD) & ~is_in(_SENTENCE_STARTERS)
    )
    return Ragged(
        split_words(casefolded).hashes() << 3 | marks | kinds,
        split_words(tokens_by_word).offsets,
    )
