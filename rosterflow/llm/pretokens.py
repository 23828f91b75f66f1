"""Splitting text into pre-tokens, and tokenizer files as Spark broadcasts."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import regex


def _byte_level_pattern(letter: str, number: str, space: str) -> str:
    """Split pattern of byte-level BPE vocabularies: words, contractions, numbers, signs, white space."""
    return (rf" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


BYTE_LEVEL_PATTERN = _byte_level_pattern(r"\p{L}", r"\p{N}", r"\s")
# The same for texts in Latin-1, in which the standard library's faster patterns can list the characters.
BYTE_LEVEL_LATIN_PATTERN = _byte_level_pattern("A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0")
SLICE_CHARS = 1_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TextSplitter:
    """Splits texts as the tokenizer does: special tokens first, then normalised text by its pattern.

    ``latin_pattern`` gives the same words in texts that Latin-1 can encode.
    """

    def __init__(self, tokenizer: dict, pattern: str, normalise: Callable[[str], str] = str,
                 latin_pattern: str | None = None):
        self._normalise = normalise
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.special else None
        self._any_words = regex.compile(pattern).findall
        self._latin_words = re.compile(latin_pattern).findall if latin_pattern else self._any_words

    def pieces(self, text: str) -> Iterator[tuple[str | None, list[str]]]:
        """The text in order: a special token, or pre-tokens of about ``SLICE_CHARS`` characters."""
        for i, section in enumerate(self._special.split(text) if self._special else [text]):
            if i % 2:
                yield section, []
            else:
                for part in slices(self._normalise(section)):
                    yield None, self._words(part)

    def _words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._any_words(text)
        return self._latin_words(text)


def byte_level_splitter(tokenizer: dict) -> TextSplitter:
    """Splits texts for a byte-level BPE vocabulary."""
    return TextSplitter(tokenizer, BYTE_LEVEL_PATTERN, latin_pattern=BYTE_LEVEL_LATIN_PATTERN)


_WORD_END = regex.compile(r"\p{L}(?=\P{L})|\S(?=\s)")


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Cut a long text where a run of letters ends or white space begins; no pre-token spans that point."""
    start = 0
    while len(text) - start > size and (end := _WORD_END.search(text, start + size)):
        yield text[start:end.end()]
        start = end.end()
    yield text[start:] if start else text


class WordMemo(dict):
    """What was computed for each distinct word, emptied when it grows beyond ``limit``.

    A word counts with its characters and ``WORD_COST``, since what is kept
    for a word grows with its length.
    """

    WORD_COST = 40

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 10_000_000):
        super().__init__()
        self._compute, self._limit, self._size = compute, limit, 0

    def ensure(self, words: set[str]) -> None:
        """Compute what is missing for ``words``, all at once."""
        missing = words.difference(self)
        if self._size + self._cost(missing) > self._limit:
            self.clear()
            self._size, missing = 0, words
        if missing:
            self._size += self._cost(missing)
            batch = list(missing)
            self.update(zip(batch, self._compute(batch)))

    def _cost(self, words: set[str]) -> int:
        return sum(map(len, words)) + len(words) * self.WORD_COST


def known_pieces(texts: Iterable[str], splitter: TextSplitter,
                 memo: WordMemo) -> Iterator[tuple[int, str | None, list[str]]]:
    """Pieces of all texts in order, at least one each, with the text's place.

    ``memo`` holds the words of the piece that was given last.
    New words are computed for about ``SLICE_CHARS`` characters at a time.
    """
    waiting, chars = [], 0
    for row, text in enumerate(texts):
        for special, words in splitter.pieces(text):
            waiting.append((row, special, words))
            chars += min(len(text), SLICE_CHARS)
            if chars >= SLICE_CHARS:
                memo.ensure(set().union(*(w for _, _, w in waiting)))
                yield from waiting
                waiting, chars = [], 0
    memo.ensure(set().union(*(w for _, _, w in waiting)))
    yield from waiting
