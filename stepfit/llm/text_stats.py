"""Statistics of whole texts and of their lines, for the quality operators."""

from __future__ import annotations

import numpy as np

from stepfit.llm.words import SPACE, Texts, mix, span_hash, windows

_STEP = np.uint64(0x9E3779B97F4A7C15)
_INSIDE = ~SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


SYMBOLS = _bytes("#*$%&|<>")
_CLASSES = {"symbol": SYMBOLS, "upper": _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "bang": _bytes("!?"), "digit": _bytes("0123456789")}
LINE_FEATURES = 9
TEXT_FEATURES = 11


def _repeats(key: np.ndarray) -> np.ndarray:
    """For each value, whether it occurred before."""
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), bool)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return again


class TextStats:
    def __init__(self, texts: Texts):
        data, at, n = texts.data, texts.at, len(texts)
        owner = texts.text_of_word
        self.n_words = texts.n_words
        self.word_chars = np.diff(np.append(0, np.cumsum(_INSIDE[data]))[at])
        self.n_symbols = np.diff(np.append(0, np.cumsum(SYMBOLS[data]))[at])

        # Lines are numbered through all texts; an empty text has one empty line.
        breaks = np.flatnonzero(data == 0x0A)
        break_text = np.searchsorted(at, breaks, side="right") - 1
        self.first_line = np.arange(n + 1) + np.searchsorted(breaks, at)
        start, end = np.zeros(n + len(breaks), np.int64), np.zeros(n + len(breaks), np.int64)
        number = break_text + np.arange(len(breaks))
        start[self.first_line[:-1]], end[self.first_line[1:] - 1] = at[:-1], at[1:]
        start[number + 1], end[number] = breaks + 1, breaks
        line = owner + np.searchsorted(breaks, texts.start)
        self.line_words = np.bincount(line, minlength=len(start))
        from_text = np.repeat(np.arange(n), np.diff(self.first_line)).astype(np.uint64)
        sums = texts.byte_sums
        line_key = mix(span_hash(sums, start, end, "byte") + from_text * _STEP)
        again = _repeats(line_key) & (self.line_words > 0)
        self.n_dup_lines = np.bincount(from_text[again].astype(np.int64), minlength=n)

        hashes = texts.hashes()
        place, code = windows(hashes, texts.first, 5)
        key = mix(code + owner[place].astype(np.uint64) * _STEP)
        order = np.argsort(key)
        same = np.append(False, key[order[1:]] == key[order[:-1]]) if len(key) else np.zeros(0, bool)
        twice = place[order[same | np.append(same[1:], False)]] if len(key) else place
        change = np.zeros(len(hashes) + 6, np.int64)
        change[twice] += 1
        change[twice + 5] -= 1
        covered = np.cumsum(change)[:len(hashes)] > 0
        self.n_repeat_words = np.bincount(owner[covered], minlength=n)

        share = []
        for table in _CLASSES.values():
            count = np.append(0, np.cumsum(table[data]))
            inside = count[texts.end] - count[texts.start]
            share.append((inside > 0) if table is not _CLASSES["upper"] else (inside * 2 > texts.end - texts.start))
        share.append((texts.end - texts.start == 1) & SYMBOLS[data[texts.start]])
        share.append(np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) if len(hashes) else owner == 0)
        many = np.maximum(self.line_words, 1)
        by_line = [np.bincount(line[flag], minlength=len(start)) / many for flag in share]
        self.lines = np.stack([np.ones(len(start)), *by_line, np.log1p(self.line_words) / 5, again], axis=1)
        words = np.maximum(self.n_words, 1)
        by_text = [np.bincount(owner[flag], minlength=n) / words for flag in share]
        self.texts = np.stack([np.log1p(self.n_words), self.word_chars / words, *by_text, self.n_repeat_words / words,
                               self.n_dup_lines / np.diff(self.first_line), self.n_symbols / words], axis=1)
