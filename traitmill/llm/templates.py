"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Ann runs 5 km, then Ann rests" and "Omar runs 12.5 miles; then Omar rests" both normalize to
"<name> runs <number> <unit> then <name> rests". Case and punctuation are ignored.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from traitmill.llm.vocabulary import ALL_STOP_WORDS
from traitmill.llm.words import (
    RaggedArray,
    raw_bytes,
    rehash,
    split_words,
    string_hashes,
    replace_punctuation,
)

FIXED, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. Each also matches with a trailing "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile acre hectare
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr h day week month year
    cent dollar euro yen rupee peso usd eur gbp
    percent degree mph kph watt kw volt joule calorie byte kb mb gb
""".split()

# Words that often start a sentence in a question. They are not names even when capitalized.
SENTENCE_STARTERS = """
    after all before calculate compute during each every explain find given her his how its let
    now since so solve suppose their then there these when where while who why
""".split()


class Template(NamedTuple):
    """Hashes of the lowercased `words` of a batch of texts, and each word's placeholder kind."""

    words: RaggedArray
    kinds: np.ndarray

    def with_placeholders(self) -> RaggedArray:
        placeholder_hashes = rehash(np.arange(4, dtype=np.uint64), 0)
        positions = np.flatnonzero(self.kinds)
        hashes = self.words.values.copy()
        hashes[positions] = placeholder_hashes[self.kinds[positions]]
        return RaggedArray(hashes, self.words.bounds)


def extract_templates(texts: pa.Array) -> Template:
    """Split texts into words and classify each as a number, unit, name or fixed text.

    A unit must directly follow a number. Any other title-case word is a name, unless it is a stop
    word or a sentence starter.
    """
    texts = pc.replace_substring_regex(texts, r"(\d)[.,:](\d)", r"\1_\2")
    texts = pc.replace_substring_regex(texts, r"(\d)([A-Za-z])", r"\1 \2")
    words, bounds = split_words(replace_punctuation(texts))

    # Dictionary-encode so that each distinct word is classified only once.
    dict_encoded = pc.dictionary_encode(words)
    unique_words = dict_encoded.dictionary
    lowercased = pc.utf8_lower(dict_encoded.dictionary)

    def is_in(*choices: str) -> np.ndarray:
        return np.asarray(pc.is_in(lowercased, pa.array(choices, lowercased.type)))

    data, offsets = raw_bytes(unique_words)
    kinds = np.zeros(len(unique_words), np.int8)
    kinds[
        np.asarray(pc.utf8_is_title(unique_words))
        & ~is_in(*ALL_STOP_WORDS, *SENTENCE_STARTERS)
    ] = NAME
    kinds[(data[offsets[:-1]] - ord("0") < 10) | is_in(*NUMBER_WORDS)] = NUMBER
    is_unit = is_in(*UNITS, *(f"{unit}s" for unit in UNITS))

    word_indices = dict_encoded.indices.to_numpy()
    kinds = kinds[word_indices]
    follows_number = np.append(False, kinds == NUMBER)
    follows_number[bounds] = False
    kinds[follows_number[:-1] & is_unit[word_indices]] = UNIT
    return Template(RaggedArray(string_hashes(lowercased)[word_indices], bounds), kinds)
