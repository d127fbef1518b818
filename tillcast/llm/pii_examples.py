"""Synthetic training data for an unannotated corpus: fake PII and hard negatives embedded in corpus text."""

import random
import string
from collections.abc import Iterator, Sequence

from tillcast.llm.pii_features import (
    CUES,
    GIVEN_NAMES,
    MONTHS,
    NAME_PARTICLES,
    PLACE_PREFIXES,
    STREET_WORDS,
    NON_PERSON_WORDS,
    TITLES,
    TOP_LEVEL_DOMAINS,
)
from tillcast.llm.pii_patterns import passes_luhn

Example = tuple[str, list[tuple[str, int, int]]]

# Templates per PII kind. `#` is a digit, `«` and `»` delimit the span, and `_FakeValueGenerator` fills the placeholders.
_TEMPLATES = {
    "email": [
        "{hint}«{word}@{word}.{domain}»",
        "{hint}«{word}.{word}@{word}.{word}»",
        "{hint}«{word}.##@{word}#.{word}.{domain}»",
        "{hint}«{word} @ {word}.{domain}»",
        "{hint}«{word} at {word} dot {domain}»",
        "{hint}«{word} dot {word} at {word} dot {domain}»",
        "{hint}«{word} [at] {word} [dot] {domain}»",
        "{hint}«{word}.{word} [at] {word} [dot] {domain}»",
        "{hint}«{word}(at){word}(dot){domain}»",
    ],
    "ip": [
        "{hint}«{octet}.{octet}.{octet}.{octet}»",
        "{hint}«2001:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}»",
    ],
    "card": ["{hint}«{card}»", "{hint}«{grouped_card}»", "{hint}«{short_card}»"],
    "phone": [
        "{hint}«+# (###) ###-####»",
        "{hint}«+## ## #### ####»",
        "{hint}«(###) ###-####»",
        "{hint}«###-###-####»",
        "{hint}«###.###.####»",
        "{cue}«### ### ####»",
        "{cue}«0# ## ## ## ##»",
        "{cue}«0## #######»",
        "{cue}«###-####»",
        "{cue}«##########»",
    ],
    "person": [
        "«{given} {surname}»",
        "«{given} {Word}»",
        "{title} «{Word}»",
        "{title} «{full_name}»",
        "{label}: «{full_name}»",
        "{label}: «{loud_name}»",
        "{label}{copula}«{full_name}»",
        "{label}{copula}«{Word} {Word}»",
        "{greeting} «{full_name}»",
        "{introduction} «{full_name}»",
        "«{Word} {Word}» {speaks}",
    ],
    "address": ["«{house} {Word} {street}»", "«{house} {Word} {Word} {street}»"],
    "birth_date": [
        "{cue}«19##-0#-1#»",
        "{cue}«0#/1#/19##»",
        "{cue}«{day} {month} 19##»",
        "{cue}«{month} {day}, 19##»",
    ],
    "national_id": [
        "{hint}«###-##-####»",
        "{cue}«#########»",
        "{cue}«{letter}########»",
    ],
    "iban": [
        "{hint}«{letter}{letter}####################»",
        "{hint}«{letter}{letter}## #### #### #### #### ##»",
        "{hint}«{letter}{letter}## {letter}{letter}{letter}{letter} #### #### #### ##»",
    ],
    "secret": [
        '{cue}"«{hex}»"',
        "{cue}«{hex}»",
        "{cue}'«{key}»'",
        "{cue}«{key}»",
        "{cue}«{Word}{word}###»",
    ],
    "password": [
        "{label}{assignment}«{word}»",
        "{label}{copula}«{password}»",
        '{label}{copula}"«{password}»"',
    ],
}
# Person names have the most varied formats, so they are oversampled.
_SAMPLING_WEIGHTS = {kind: 4 if kind == "person" else 1 for kind in _TEMPLATES}
# Text that looks like PII but is not.
_HARD_NEGATIVE_TEMPLATES = [
    "{hint}{number}",
    "{hint}{number} {word} {number}",
    "{hint}{failing_card}",
    "{hint}{grouped_failing_card}",
    "{hint}#.#",
    "{hint}#.##.#",
    "{hint}{octet}.{octet}.{octet}.9##",
    "{hint}3##.{octet}.{octet}.{octet}",
    "{hint}{octet}.4##.{octet}.{octet}",
    "{hint}{hex}",
    "{hint}{key}",
    "{hint}{letter}########",
    "{hint}978-#-##-######-#",
    "{cue}###-###-####",
    "{number} {number} {number} {number}",
    "## ## ## ## ## ##",
    "### ### ####",
    "###-####",
    "19##-20##",
    "20##-0#-1#",
    "0#/1#/20##",
    "{day} {month} 20##",
    "{month} {day}, 20##",
    "1#:##:##",
    "$#,###.##",
    "+{day}%",
    "+# ###",
    "{house} {Word} {Word}",
    "{Word} {street}",
    "{given}",
    "{given} {word}",
    "{given}. {Word}",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{given} {thing}",
    "{place} {given} {Word}",
    "{place} {given} {thing}",
    "{full_name} {thing}",
    "{introduction} {Word} {thing}",
    "{any_label} {word} {word}",
    "{any_label} is {word}",
    "{any_label} {thing}",
    "{any_label}. {Word} {word}",
    "{any_label} {word}. {Word}",
    "{word} dot {word}",
    "@{word}",
    "{word} @ #.##",
    "{word}#.{word}.{domain}/{word}/####",
]
_SURNAME_TEMPLATES = [
    *["{Word}"] * 5,
    "{letter}. {Word}",
    "{Word}-{Word}",
    "{Word} {Word}",
    "{particle} {Word}",
    "O'{Word}",
]
_INTRODUCTIONS = ["I am", "I'm", "met", "named", "by"]
_SPEECH_VERBS = ["said", "says", "told", "wrote"]
_PASSWORD_TEMPLATES = [
    "{word}{word}{word}{word}",
    "{Word}{Word}{Word}{Word}",
    "{word}{day}",
    "{Word}{word}{house}",
    "{key}",
]
_KEY_CHARACTERS = string.ascii_letters + string.digits
_COMMON_WORDS = "a and as at but for from has here in is it not of on please said that the this to was with".split()


def generate_synthetic_examples(
    passages: Sequence[Sequence[str]], n_examples: int, seed: int = 0
) -> Iterator[Example]:
    """Yield lines of passage words with one or two synthetic values each. About half the values are hard negatives."""
    rng = random.Random(seed)
    passages = [*filter(None, passages), _COMMON_WORDS]

    def sample_context() -> str:
        words = rng.choice(passages)
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randrange(5)])

    for _ in range(n_examples):
        text, spans = sample_context(), []
        for _ in range(rng.choice([1, 1, 2])):
            kind = (
                rng.choices(list(_SAMPLING_WEIGHTS), _SAMPLING_WEIGHTS.values())[0]
                if rng.random() < 0.5
                else "impersonal"
            )
            template = rng.choice(_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES))
            template = "".join(
                rng.choice(string.digits) if character == "#" else character
                for character in template
            )
            value = template.format_map(_FakeValueGenerator(rng, kind))
            if "«" in value:
                start, end = (
                    len(text) + value.index("«"),
                    len(text) + value.index("»") - 1,
                )
                spans.append(("secret" if kind == "password" else kind, start, end))
            text += value.replace("«", "").replace("»", "")
            text += rng.choice([" ", " ", " ", ". ", ", ", "! "]) + sample_context()
        yield text, spans


class _FakeValueGenerator:
    """A mapping for `str.format_map` that generates a new random value on every placeholder lookup."""

    def __init__(self, rng: random.Random, kind: str):
        choice = rng.choice
        self._chance = rng
        self._makers = {
            "label": lambda: choice([str.lower, str.title, str.upper])(
                choice(CUES[kind])
            ),
            "any_label": lambda: choice([str.lower, str.title])(
                choice(CUES[choice(["password", "person", "greeting"])])
            ),
            "assignment": lambda: choice([": ", " = ", "="]),
            "copula": lambda: choice([self["assignment"], " is ", " "]),
            "cue": lambda: self["label"] + self["link"],
            "link": lambda: choice(
                [" ", ": ", " = ", "=", " is ", " on ", " number ", " me at ", " no. "]
            ),
            "hint": lambda: choice(["", self["cue"]]),
            "word": lambda: self._drawn(string.ascii_lowercase, rng.randint(4, 8)),
            "Word": lambda: self["word"].title(),
            "letter": lambda: choice(string.ascii_uppercase),
            "given": lambda: choice(GIVEN_NAMES),
            "surname": lambda: choice(_SURNAME_TEMPLATES).format_map(self),
            "full_name": lambda: f"{self[choice(['given', 'Word', 'Word'])]} {self['surname']}",
            "loud_name": lambda: f"{self['Word']} {self['Word']}".upper(),
            "particle": lambda: choice(NAME_PARTICLES),
            "greeting": lambda: choice(CUES["greeting"]).title() + choice(["", ","]),
            "introduction": lambda: choice(_INTRODUCTIONS),
            "speaks": lambda: choice(_SPEECH_VERBS),
            "place": lambda: choice(PLACE_PREFIXES),
            "thing": lambda: choice(NON_PERSON_WORDS),
            "password": lambda: choice(_PASSWORD_TEMPLATES).format_map(self),
            "title": lambda: choice(TITLES) + choice(["", "."]),
            "street": lambda: choice(STREET_WORDS),
            "month": lambda: choice(MONTHS),
            "domain": lambda: choice(TOP_LEVEL_DOMAINS),
            "day": lambda: rng.randint(1, 28),
            "house": lambda: rng.randrange(1, 10 ** rng.randint(1, 4)),
            "number": lambda: rng.randrange(10 ** rng.randint(1, 12)),
            "octet": lambda: rng.randrange(choice([10, 256, 256])),
            "quad": lambda: choice(string.digits) + self._drawn("0123456789abcdef", 3),
            "hex": lambda: self._drawn("0123456789abcdef", choice([32, 40, 64])),
            "key": lambda: choice(string.digits)
            + self._drawn(_KEY_CHARACTERS, rng.randint(15, 47)),
            "card": lambda: self._card(16, True),
            "failing_card": lambda: self._card(choice([15, 16, 16]), False),
            "grouped_card": lambda: choice(" -.").join(
                _groups(self._card(16, True), (4, 8, 12))
            ),
            "grouped_failing_card": lambda: choice(" -.").join(
                _groups(self._card(16, False), (4, 8, 12))
            ),
            "short_card": lambda: choice([" ", "-", ""]).join(
                _groups(self._card(15, True), (4, 10))
            ),
        }

    def __getitem__(self, field: str) -> str:
        return str(self._makers[field]())

    def _drawn(self, alphabet: str, length: int) -> str:
        return "".join(self._chance.choices(alphabet, k=length))

    def _card(self, length: int, valid: bool) -> str:
        prefix = self._drawn(string.digits, length - 1)
        return self._chance.choice(
            [
                prefix + check_digit
                for check_digit in string.digits
                if passes_luhn(prefix + check_digit) == valid
            ]
        )


def _groups(digits: str, split_points: tuple[int, ...]) -> list[str]:
    return [
        digits[start:end]
        for start, end in zip((0, *split_points), (*split_points, len(digits)))
    ]
