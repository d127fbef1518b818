"""Candidate span generation and feature extraction for PII detection.

Every span within one line of at most `MAX_SPAN_TOKENS` tokens and `MAX_SPAN_WORDS` words is a candidate. The word lists
only supply features, whose weights are learned.

A span has start boundary (opening), end boundary (closing) and span-level features. Boundary features are computed per
token, and span-level features are shared by all spans with the same signature (`make`), so scoring every span costs
little more than one pass over the tokens.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillcast.llm.arrays import sizes_to_offsets, concat_ranges, splitmix64
from tillcast.llm.pii_patterns import LUHN_DOUBLES, is_octet
from tillcast.llm.words import split_words

MAX_SPAN_TOKENS = 16
MAX_SPAN_WORDS = 8
CUE_WINDOW_SIZE = 4
LONG_WORD_LENGTH = 15
STARTS_PER_CHUNK = 1 << 14
_HASH_BASE = 0x9E3779B97F4A7C15

# Common given names, and titles that precede a surname.
GIVEN_NAMES = """Ahmed Aisha Alice Andrew Anna Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily
Emma Fatima George Hans Isabel James Jane Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda Luis
Maria Marie Mary Matthew Michael Mohammed Olga Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie
Stefan Susan Thomas William""".split()
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Sr Sra".split()
# Words that typically appear inside a span.
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square Street Way".split()
)
MONTHS = "January February March April May June July August September October November December".split()
TOP_LEVEL_DOMAINS = "com edu gov info io net org".split()
# Words that mark a place or other non-person entity, noun suffixes that are rare in surnames, and name particles.
PLACE_PREFIXES = "Fort Lake Las Los Mount New Port Saint San Santa St".split()
NON_PERSON_WORDS = """Academy Airport Award Bank Bay Bridge Center Centre Church City College Company Corp County Group
Hospital Hotel Inc Institute Island Library License Ltd Museum Prize River School Service Support Team Valley""".split()
NON_PERSON_SUFFIXES = ("ics", "ing", "ity", "ment", "ogy", "sion", "tion", "ware")
NAME_PARTICLES = "al bin da de del di van von".split()
# Context keywords that precede a kind of PII, or a number that is not PII.
CUES = {
    "email": "contact email mail".split(),
    "ip": "host ip server".split(),
    "card": "amex card credit mastercard visa".split(),
    "phone": "call cell fax mobile phone tel telefon telephone".split(),
    "birth_date": "birth birthday born dob".split(),
    "national_id": "passport ssn taxpayer".split(),
    "iban": "account iban".split(),
    "secret": "api_key apikey bearer key secret token".split(),
    "password": "passcode passphrase passwd password pwd".split(),
    "person": "applicant attn author client customer employee guest name owner patient student surname".split(),
    "greeting": "dear hello hi regards sincerely thanks".split(),
    "impersonal": "build checksum commit invoice isbn item order page ref serial ticket total version".split(),
}

_WORD_CLASSES = (
    dict.fromkeys(GIVEN_NAMES, "given")
    | dict.fromkeys(TITLES, "title")
    | dict.fromkeys(STREET_WORDS, "street")
    | dict.fromkeys(MONTHS, "month")
    | dict.fromkeys(PLACE_PREFIXES, "place")
    | dict.fromkeys(NON_PERSON_WORDS, "thing")
    | dict.fromkeys(NAME_PARTICLES, "particle")
)
_LOWERCASE_WORD_CLASSES = dict.fromkeys(TOP_LEVEL_DOMAINS, "domain") | {
    "at": "at",
    "dot": "dot",
}
_CUE_IDS = {
    word: cue_id for cue_id, words in enumerate(CUES.values(), 1) for word in words
}
_LEXICON_WORDS = (*map(str.lower, _WORD_CLASSES), *_LOWERCASE_WORD_CLASSES, *_CUE_IDS)
_NON_PERSON_SUFFIX_PATTERN = f"({'|'.join(NON_PERSON_SUFFIXES)})$"
_TOKEN_ATTRIBUTES = ("fine", "coarse", "make", "cue", "digits", "odd_sum", "even_sum")
_FLAGS = ("opens", "closes", "letters", "plain", "above_octet", "is_break")
_COUNTED_ATTRIBUTES = ("digits", "letters", "plain", "above_octet")


class TokenisedTexts:
    """A batch of texts as one token sequence: runs of word characters, other visible characters, and line breaks.

    A line break is also inserted before, between and after the texts. For each token, `rows` holds the index of its
    text, and `first_characters` and `end_characters` hold its offsets within that text.
    """

    def __init__(self, texts: list[str]):
        starts, ends, tokens = _tokenise("\n".join(["", *texts, ""]))
        text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        self.rows = np.searchsorted(text_starts, starts, "right") - 1
        self.first_characters, self.end_characters = (
            starts - text_starts[self.rows],
            ends - text_starts[self.rows],
        )
        self._glued = (starts == np.roll(ends, 1)).astype(np.int64)
        attributes = self._traits = _compute_token_attributes(tokens)
        self.breaks = np.flatnonzero(attributes["is_break"])
        self.lines = np.cumsum(attributes["is_break"]) - 1
        self._glued[self.breaks] = self._glued[self.breaks[:-1] + 1] = 0

        positions = np.arange(len(starts))
        last_cue = np.roll(
            np.maximum.accumulate(
                np.where(attributes["cue"] | attributes["is_break"], positions, 0)
            ),
            1,
        )
        self._cue_before = np.where(
            positions - last_cue <= CUE_WINDOW_SIZE, attributes["cue"][last_cue], 0
        )
        self._cue_distance = np.where(self._cue_before, positions - last_cue, 0)
        self._before = {
            name: sizes_to_offsets(attributes[name]) for name in _COUNTED_ATTRIBUTES
        }
        # Which digits the Luhn checksum doubles depends on where the span ends, so keep a prefix sum for each parity.
        end_parity = self._before["digits"][1:] % 2
        self._luhn_before = np.stack(
            [
                sizes_to_offsets(
                    np.where(
                        end_parity == parity,
                        attributes["even_sum"],
                        attributes["odd_sum"],
                    )
                )
                for parity in (0, 1)
            ]
        )
        powers, self._inverse_powers = _hash_powers(1 << len(starts).bit_length())
        self._hashes_before = {
            name: sizes_to_offsets(
                (
                    splitmix64(attributes[name] + self._glued) * powers[: len(starts)]
                ).view(np.int64)
            )
            for name in ("fine", "coarse", "make")
        }

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield windows in bounded-size chunks: each token that can start a span, and that span's maximum end."""
        window_starts = np.flatnonzero(self._traits["opens"])
        word_ids = np.cumsum(1 - self._glued) - 1
        word_starts = np.flatnonzero(self._glued == 0)
        for chunk in np.array_split(
            window_starts, 1 + len(window_starts) // STARTS_PER_CHUNK
        ):
            word_limits = word_starts.take(
                word_ids[chunk] + MAX_SPAN_WORDS, mode="clip"
            )
            yield chunk, np.minimum(
                np.minimum(word_limits, self.breaks[self.lines[chunk] + 1]),
                chunk + MAX_SPAN_TOKENS,
            )

    def prefixes(
        self, window_starts: np.ndarray, window_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window index and exclusive end of every candidate that is a prefix of one of the windows."""
        last_tokens = concat_ranges(window_starts, window_ends - window_starts)
        is_valid_end = self._traits["closes"][last_tokens] > 0
        return (
            np.arange(len(window_starts)).repeat(window_ends - window_starts)[
                is_valid_end
            ],
            last_tokens[is_valid_end] + 1,
        )

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start tokens and exclusive ends of all candidates, in order and in bounded-size chunks."""
        for window_starts, window_ends in self.stretches():
            window_ids, ends = self.prefixes(window_starts, window_ends)
            yield window_starts[window_ids], ends

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return one row of feature keys per candidate."""
        return np.hstack(
            [
                self.opening_features(starts),
                self.closing_features(ends),
                self.span_features(starts, ends),
            ]
        )

    def opening_features(self, starts: np.ndarray) -> np.ndarray:
        word, fine, coarse = (self._traits[name] for name in ("word", "fine", "coarse"))
        no_space_before = self._glued
        cue = self._cue_before[starts]
        left = starts - 1
        far_left = starts - 2
        same_line = 1 - self._traits["is_break"][left]
        return _keys(
            100,
            (cue,),
            (fine[starts],),
            (word[left],),
            (word[left], coarse[starts]),
            (fine[left], no_space_before[starts], coarse[starts]),
            (fine[far_left] * same_line, fine[left], coarse[starts]),
            (
                coarse[far_left] * no_space_before[left],
                coarse[left],
                no_space_before[starts],
            ),
            (
                cue,
                self._cue_distance[starts],
                word[left] * (self._cue_distance[starts] > 1),
                fine[starts],
            ),
        )

    def closing_features(self, ends: np.ndarray) -> np.ndarray:
        word, fine, coarse = (self._traits[name] for name in ("word", "fine", "coarse"))
        no_space_before = self._glued
        last = ends - 1
        right = ends
        far_right = np.minimum(ends + 1, len(word) - 1)
        return _keys(
            200,
            (fine[last],),
            (word[right],),
            (word[right], coarse[last]),
            (fine[right], no_space_before[right], coarse[last]),
            (
                coarse[far_right] * no_space_before[far_right],
                coarse[right],
                no_space_before[right],
            ),
        )

    def span_features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        fine = self._traits["fine"]
        cue = self._cue_before[starts]
        n_digits = np.minimum(self._count("digits", starts, ends), 24)
        n_plain = self._count("plain", starts, ends)
        has_letters = self._count("letters", starts, ends) > 0
        parity = self._before["digits"][ends] % 2
        passes_luhn = (
            self._luhn_before[parity, ends] - self._luhn_before[parity, starts]
        ) % 10 == 0
        card_like = np.where(
            (n_digits >= 13) & (n_digits <= 19) & ~has_letters, 1 + passes_luhn, 0
        )
        fine_shape = self._shape("fine", starts, ends)
        coarse_shape = self._shape("coarse", starts, ends)
        return _keys(
            300,
            (np.zeros_like(starts),),
            (ends - starts,),
            (fine_shape,),
            (fine_shape, cue),
            (fine_shape, card_like),
            (coarse_shape,),
            (coarse_shape, cue),
            (coarse_shape, self._count("above_octet", starts, ends) > 0),
            (n_digits, has_letters),
            (card_like,),
            (n_plain,),
            (fine[starts], fine[ends - 1]),
        )

    def makes(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group spans by signature, which determines `span_features`. Return representative indices and group ids."""
        return _factorize(self._shape("make", starts, ends) + self._cue_before[starts])

    def openings(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group starts by context, which determines `opening_features`. Return representative indices and group ids."""
        left = starts - 1
        cue = (self._cue_before[starts], self._cue_distance[starts])
        shape = self._shape("fine", np.maximum(left - 1, 0), starts + 1)
        return _factorize(_keys(0, (shape, self._traits["word"][left], *cue))[:, 0])

    def closings(self, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Group ends by context, which determines `closing_features`. Return representative indices and group ids."""
        shape = self._shape("fine", ends - 1, np.minimum(ends + 2, len(self.rows)))
        return _factorize(_keys(0, (shape, self._traits["word"][ends]))[:, 0])

    def _count(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._before[name][ends] - self._before[name][starts]

    def _shape(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a polynomial hash of each span's token shapes and whitespace positions."""
        prefix_hashes = self._hashes_before[name].view(np.uint64)
        tail_hash = splitmix64(
            (prefix_hashes[ends] - prefix_hashes[starts + 1])
            * self._inverse_powers[starts + 1]
        )
        return tail_hash.view(np.int64) + self._traits[name][starts]


@lru_cache(maxsize=2)
def _hash_powers(n_powers: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(n_powers, factor, np.uint64))
        for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    ]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the keys. Return one representative index per distinct key, and the code of every key."""
    encoded = pa.array(keys).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    representatives = np.zeros(len(encoded.dictionary), np.intp)
    representatives[codes] = np.arange(len(codes))
    return representatives, codes


def _keys(first_template_id: int, *templates: tuple[np.ndarray, ...]) -> np.ndarray:
    keys = np.zeros((len(templates), len(templates[0][0])), np.uint64)
    for template_id, (key, parts) in enumerate(zip(keys, templates), first_template_id):
        key += template_id
        for part in parts:
            key *= _HASH_BASE
            key += part.astype(np.uint64)
    return keys.T


def _tokenise(text: str) -> tuple[np.ndarray, np.ndarray, pa.DictionaryArray]:
    """Return the start, end and string of each token. The text must begin and end with a line break."""
    utf8 = text.encode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    is_word_char, is_visible = np.zeros((2, max(code_points.max(), 127) + 1), bool)
    for code_point in [
        *range(128),
        *pa.array(code_points[code_points > 127]).unique().to_pylist(),
    ]:
        is_word_char[code_point] = chr(code_point).isalnum() or chr(code_point) == "_"
        is_visible[code_point] = (
            not chr(code_point).isspace() or chr(code_point) == "\n"
        )
    is_word_char = is_word_char[code_points]
    is_visible = is_visible[code_points]
    continues_word = is_word_char & np.roll(is_word_char, 1)
    starts = np.flatnonzero(is_visible & ~continues_word)
    ends = np.flatnonzero(is_visible & ~np.roll(continues_word, -1)) + 1
    byte_offsets = np.flatnonzero(np.frombuffer(utf8 + b" ", np.uint8) & 0xC0 != 0x80)
    boundaries = byte_offsets[np.column_stack([starts, ends]).ravel()].astype(np.int32)
    tokens_and_gaps = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8)
    )
    return starts, ends, tokens_and_gaps[::2].dictionary_encode()


def _compute_token_attributes(tokens: pa.DictionaryArray) -> dict[str, np.ndarray]:
    """Return one array per token attribute.

    Most distinct tokens are short words outside the lexicon, so these are mapped to one lowercase and one title-case
    placeholder whose attributes are computed only once.
    """
    vocabulary = tokens.dictionary
    token_ids = tokens.indices.to_numpy()
    is_short_word = pc.and_(
        pc.utf8_is_alpha(vocabulary),
        pc.less(pc.utf8_length(vocabulary), LONG_WORD_LENGTH),
    )
    is_generic_word = pc.and_not(
        is_short_word, pc.is_in(pc.utf8_lower(vocabulary), pa.array(_LEXICON_WORDS))
    )
    is_namelike = pc.and_not(
        pc.utf8_is_title(vocabulary),
        pc.match_substring_regex(vocabulary, _NON_PERSON_SUFFIX_PATTERN),
    )
    placeholders = pc.if_else(
        pc.utf8_is_lower(vocabulary),
        "word",
        pc.if_else(is_namelike, "Word", vocabulary),
    )
    normalised = pc.if_else(
        is_generic_word, placeholders, vocabulary
    ).dictionary_encode()
    attribute_table = np.array(
        [_describe_token(token) for token in normalised.dictionary.to_pylist()],
        np.int64,
    )
    normalised_ids = normalised.indices.to_numpy().astype(np.intp)[token_ids]
    columns = [
        *attribute_table.T[: len(_TOKEN_ATTRIBUTES)],
        *attribute_table.T[len(_TOKEN_ATTRIBUTES) :].astype(np.int8),
    ]
    attributes = {
        name: column.take(normalised_ids)
        for name, column in zip(_TOKEN_ATTRIBUTES + _FLAGS, columns)
    }
    word_hashes = (
        split_words(pc.replace_substring(pc.utf8_lower(vocabulary), "\n", "\\n"))
        .hashes()
        .view(np.int64)
    )
    return attributes | {
        "word": np.where(
            attributes["digits"], attributes["fine"], word_hashes[token_ids]
        )
    }


def _describe_token(token: str) -> tuple[int, ...]:
    """Return a token's `_TOKEN_ATTRIBUTES` and `_FLAGS` values.

    The two Luhn sums apply when an odd and an even number of digits follow the token, respectively.
    """
    digits = (
        []
        if token.isalpha()
        else [
            int(character) for character in reversed(token) if "0" <= character <= "9"
        ]
    )
    is_word = token[0].isalnum() or token[0] == "_"
    is_number = 0 < len(digits) == len(token)
    word_class = _WORD_CLASSES.get(token) or _LOWERCASE_WORD_CLASSES.get(token.lower())
    if word_class == "given":
        fine, coarse = word_class, "Aa"
    elif word_class or not is_word:
        fine = coarse = word_class or token
    elif is_number:
        fine, coarse = f"9*{min(len(token), 20)}", "9"
    elif digits:
        fine, coarse = _mixed_shape(token), "a9"
    else:
        fine, coarse = _letter_shapes(token)
    luhn_sums = [
        sum(digits[1 - offset :: 2]) + sum(LUHN_DOUBLES[d] for d in digits[offset::2])
        for offset in (0, 1)
    ]
    return (
        *[
            xxhash.xxh3_64_intdigest(text.encode()) >> 1
            for text in (fine, coarse, token if digits else fine)
        ],
        _CUE_IDS.get(token.lower(), 0),
        len(digits),
        *luhn_sums,
        is_word or token in ("(", "+"),
        is_word,
        is_word and not is_number,
        coarse in ("aa", "AA"),
        is_number and not is_octet(token),
        token == "\n",
    )


def _letter_shapes(token: str) -> tuple[str, str]:
    coarse = "AA" if token.isupper() else "Aa" if token[0].isupper() else "aa"
    if len(token) >= LONG_WORD_LENGTH:
        return f"{coarse}*long", coarse
    if coarse == "Aa" and len(token) > 6 and token.endswith(NON_PERSON_SUFFIXES):
        return "thing", "thing"
    return coarse, coarse


def _mixed_shape(token: str) -> str:
    if re.fullmatch(r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,27})?", token):
        return f"AA99*{len(token) > 4}"
    return f"{'hex' if re.fullmatch('[0-9a-fA-F]+', token) else 'a9'}*{min(len(token).bit_length(), 6)}"
