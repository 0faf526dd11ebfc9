"""Normalization and tokenization of titles, affiliations and personal names for matching."""

from __future__ import annotations

import unicodedata

# Latin letters with a stroke or bar, which Unicode does not decompose into a base and a mark.
_STROKED_TO_ASCII = {
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "ð": "d",
    "ħ": "h",
    "ı": "i",
    "ŧ": "t",
}
_LATIN_CODE_POINTS = (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00))


def _build_ascii_folding_map() -> dict[str, str]:
    letters = (chr(code_point) for code_point in _LATIN_CODE_POINTS)
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0] for letter in letters
    }
    return _STROKED_TO_ASCII | {
        letter: base for letter, base in base_letters.items() if "a" <= base <= "z"
    }


_ASCII_FOLDING_MAP = _build_ascii_folding_map()


def words(text: str) -> str:
    """Tokenize ``text`` into lowercase words, in order, removing accents from Latin letters."""
    accented_chars = "".join(_ASCII_FOLDING_MAP)
    ascii_chars = "".join(_ASCII_FOLDING_MAP.values())
    folded = f"translate(lower({text}), '{accented_chars}', '{ascii_chars}')"
    return rf"regexp_extract_all({folded}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)"


def name_words(name: str) -> str:
    """Tokenize a personal name with `words`, reordering "Family, Given" to put the family name last."""
    return words(f"regexp_replace({name}, '(?s)^([^,]*),(.*)$', '$2 $1')")


def with_bigrams(word_list: str) -> str:
    """Append space-separated bigrams to an array of words and deduplicate the result."""
    bigrams = f"transform({word_list}, (word, at) -> concat(word, ' ', get({word_list}, at + 1)))"
    return f"array_distinct(array_compact(concat({word_list}, {bigrams})))"
