"""Normalize texts into templates: lowercase words with typed placeholders for numbers, names and units."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from skerry.llm.batches import sizes_to_offsets
from skerry.llm.measures import STOP_WORDS

LITERAL, NUMBER, UNIT, NAME = range(4)
PLACEHOLDERS = ("", "<number>", "<unit>", "<name>")

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    """.split()
# Units of length, mass, volume, time, speed, currency and ratio. Matched only after a number, with an optional "s".
UNITS = """
    mm cm m km millimeter centimeter meter metre kilometer kilometre inch inches ft foot feet yard mile
    mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter litre cup pint gallon
    sec second min minute h hour day week month year
    mph kph knot
    cent dollar euro yen usd eur gbp
    percent degree
    """.split()
# Scripts written without spaces between words. Each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
# Captures a number or unspaced-script character as a standalone word, or matches a run of punctuation to drop.
STANDALONE_OR_PUNCTUATION_PATTERN = (
    rf"(\pN+(?:[.,]\pN+)*|{UNSPACED_SCRIPT_PATTERN}\pM*)|[^\pL\pM\pN\s]+"
)


class Tokenization(NamedTuple):
    """A grouping of words into tokens, each either a literal word or a placeholder slot.

    ``places`` holds the word offset of each token plus a final end offset, and ``kinds`` holds the token types. A
    window only adds information over the simpler tokenizations if it contains a token whose type is in ``news``.
    """

    places: np.ndarray
    kinds: np.ndarray
    news: tuple[int, ...]


class TemplateBatch:
    """The flattened words of a batch of texts, with each word's text index and token type.

    A name is any capitalised word of two or more letters that is not a stop word. This also matches sentence-initial
    words, but ensures that a word has the same type wherever it is quoted.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(
            pc.replace_substring_regex(
                texts, STANDALONE_OR_PUNCTUATION_PATTERN, r" \1 "
            )
        )
        non_empty = pc.not_equal(word_lists.flatten(), "")
        words = word_lists.flatten().filter(non_empty).dictionary_encode()
        self.owners = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        self.starts = sizes_to_offsets(np.bincount(self.owners, minlength=len(texts)))
        self._entries = words.indices.to_numpy()
        self._folded = pc.replace_substring(
            pc.utf8_lower(words.dictionary), "ß", "ss"
        ).cast(pa.string())
        word_bytes = self._folded.cast(pa.binary()).to_numpy(zero_copy_only=False)
        self._hashes = np.fromiter(map(xxh64_intdigest, word_bytes), np.uint64)

        def to_mask(flags: pa.Array) -> np.ndarray:
            return flags.to_numpy(zero_copy_only=False)

        def is_in(vocabulary: list[str]) -> np.ndarray:
            return to_mask(pc.is_in(self._folded, pa.array(vocabulary)))

        is_number = to_mask(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(self._folded, 0, 1))
        ) | is_in(NUMBER_WORDS)
        starts_upper = to_mask(
            pc.utf8_is_upper(pc.utf8_slice_codeunits(words.dictionary, 0, 1))
        )
        is_capitalised = starts_upper & ~to_mask(pc.utf8_is_upper(words.dictionary))
        kinds = np.select(
            [is_number, is_capitalised & ~is_in(sorted(STOP_WORDS))],
            [NUMBER, NAME],
            LITERAL,
        ).astype(np.int8)
        self.kinds, self._number_words = (
            kinds[self._entries],
            is_in(NUMBER_WORDS)[self._entries],
        )
        is_unspaced = to_mask(
            pc.match_substring_regex(self._folded, f"^{UNSPACED_SCRIPT_PATTERN}")
        )[self._entries]
        self.unspaced_words = np.bincount(
            self.owners[is_unspaced], minlength=len(texts)
        )
        after_number = (
            np.flatnonzero(
                (self.kinds[:-1] == NUMBER) & (self.owners[:-1] == self.owners[1:])
            )
            + 1
        )
        is_unit = is_in(UNITS + [f"{unit}s" for unit in UNITS])
        self.kinds[after_number[is_unit[self._entries[after_number]]]] = UNIT

    def readings(self) -> list[Tokenization]:
        """Return three tokenizations: verbatim, with number and unit slots, and with name slots as well.

        The second still matches when a quote changes letter case. Consecutive names, or a number followed by number
        words, collapse into a single slot.
        """
        verbatim = Tokenization(
            np.arange(len(self.kinds) + 1), np.zeros_like(self.kinds), (LITERAL,)
        )
        kinds_without_names = np.where(self.kinds == NAME, np.int8(LITERAL), self.kinds)
        return [
            verbatim,
            self._with_slots(kinds_without_names, (NUMBER, UNIT)),
            self._with_slots(self.kinds, (NAME,)),
        ]

    def _with_slots(
        self, kinds: np.ndarray, new_kinds: tuple[int, ...]
    ) -> Tokenization:
        is_boundary = np.ones(len(kinds) + 1, bool)
        is_mergeable = (kinds == NAME) | self._number_words
        is_boundary[1:-1] = ~(
            is_mergeable[1:]
            & (kinds[1:] == kinds[:-1])
            & (self.owners[1:] == self.owners[:-1])
        )
        return Tokenization(
            np.flatnonzero(is_boundary), kinds[is_boundary[:-1]], new_kinds
        )

    def codes(self, tokenization: Tokenization) -> np.ndarray:
        """Return the hash of each token's word, or of its placeholder if the token is a slot."""
        hashes = self._hashes[self._entries[tokenization.places[:-1]]]
        slots = np.flatnonzero(tokenization.kinds)
        placeholder_hashes = np.array(
            [xxh64_intdigest(text.encode()) for text in PLACEHOLDERS], np.uint64
        )
        hashes[slots] = placeholder_hashes[tokenization.kinds[slots]]
        return hashes

    def values(
        self, tokenization: Tokenization, token_indices: np.ndarray
    ) -> pa.ListArray:
        """Return the slot values for each row of a token index matrix, each prefixed with its placeholder."""
        is_slot = tokenization.kinds[token_indices] != LITERAL
        slots = token_indices[is_slot]
        sizes = tokenization.places[slots + 1] - tokenization.places[slots]
        offsets = sizes_to_offsets(sizes)
        word_indices = np.arange(offsets[-1]) + np.repeat(
            tokenization.places[slots] - offsets[:-1], sizes
        )
        slot_texts = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._folded.take(self._entries[word_indices])
            ),
            " ",
        )
        values = pc.binary_join_element_wise(
            pa.array(PLACEHOLDERS).take(tokenization.kinds[slots]), slot_texts, ""
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(is_slot.sum(axis=1)), values)
