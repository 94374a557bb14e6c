"""Detect licence text using templates compiled to word-level automata.

Templates use SPDX markup. ``<<beginOptional>>...<<endOptional>>`` marks an optional region and can be nested.
``<<var;name="...";match="...">>`` marks a variable region, which matches any words if its pattern is ``.+`` or ``.*``,
or else one of the pattern's ``|``-separated literal alternatives. All other words are mandatory and must match
exactly, ignoring only ASCII punctuation, whitespace and ASCII case.

The pattern ``.{m,n}`` matches m to n words. An unbounded wildcard is non-greedy: it stops at the first position where
the rest of the template matches, so two separate notices are not merged into one match. If no mandatory word follows,
it extends to the end of the text.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from plaudit.llm.license_templates import NAMES, NOTICES
from plaudit.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    tokenize_texts,
    map_slices,
    group_by_text,
    to_struct_array,
)

# Edge labels for wildcard and epsilon transitions. All other labels are word ids.
ANY_WORDS, NO_WORD = -1, -2
# Input symbol for unknown words. All other symbols are word ids.
OUT_OF_VOCABULARY = -3
SCAN_TYPE = (
    "n_words long, coverage double, "
    "matches array<struct<template: int, label: string, first_word: long, n_words: long, start: long, end: long>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NAMES + NOTICES,
    max_wildcard_words: int | None = None,
) -> DataFrame:
    """Match ``(label, markup)`` templates against the full ``text`` and add a ``licenses`` struct column.

    The struct holds the text's ``n_words``, its ``coverage`` (the fraction of words in any match), and the ``matches``
    in text order. Each match has its ``template`` index and ``label``, a zero-based ``first_word``, ``n_words``, and
    ``start`` and ``end`` character offsets. Matches contained in a longer match of the same template are dropped;
    matches of different templates may overlap. Null and empty texts have no words and coverage 0. Rows are scanned
    independently, so duplicate rows get identical results. Other columns are preserved, but an existing ``licenses``
    column is overwritten. Empty input returns no rows.

    If set, ``max_wildcard_words`` is the upper bound for wildcards that do not specify one.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [
        Automaton(markup, vocabulary, max_wildcard_words) for _, markup in templates
    ]
    labels = pa.array([label for label, _ in templates], pa.string())
    vocabulary_array = pa.array(vocabulary, pa.large_binary())

    @arrow_udf(SCAN_TYPE)
    def match_templates(texts: pa.Array) -> pa.Array:
        return map_slices(
            partial(_scan_texts, automata, labels, vocabulary_array), texts
        )

    return docs.withColumn("licenses", match_templates("text"))


class Wildcard(NamedTuple):
    """The minimum and maximum number of words that a wildcard matches."""

    least: int
    most: int | None


class Automaton:
    """An acyclic NFA whose edges all lead to higher-numbered states. State 0 is initial and the last is accepting."""

    def __init__(
        self,
        markup: str,
        vocabulary: dict[bytes, int],
        max_wildcard_words: int | None = None,
    ):
        self._edges: list[list[tuple[int, int]]] = [[]]
        self._wildcards: dict[int, Wildcard] = {}
        self._vocabulary = vocabulary
        optional_stack: list[int] = []
        for part in re.split(r"(<<.*?>>)", markup, flags=re.DOTALL):
            if part.startswith("<<beginOptional"):
                optional_stack.append(self._last)
            elif part.startswith("<<endOptional") and optional_stack:
                self._merge([optional_stack.pop(), self._last])
            elif var_match := re.fullmatch(
                r'<<var;.*match="(.*?)".*>>', part, flags=re.DOTALL
            ):
                self._replaceable(var_match[1], max_wildcard_words)
            elif part.startswith("<<"):
                raise ValueError(f"Unexpected markup: {part}")
            else:
                self._chain(self._last, self._labels(part))
        if optional_stack or self._last in self._reached_by(ANY_WORDS, NO_WORD):
            raise ValueError(
                f"A template must close its optional regions and have mandatory words: {markup}"
            )

    def possible_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the word positions where a match can start."""
        first_labels = {
            label
            for state in self._reached_by(NO_WORD)
            for label, _ in self._edges[state]
        } - {NO_WORD}
        return np.flatnonzero(
            np.isin(symbols, list(first_labels), kind="sort")
            | (ANY_WORDS in first_labels)
        )

    def run(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of the maximal matches from ``starts``, each bounded by its exclusive limit."""
        ends = self._ends(
            symbols, 0, starts, limits, self._exits(symbols, starts, limits)
        )
        is_maximal = np.diff(np.maximum.accumulate(ends), prepend=0) > 0
        return starts[is_maximal], ends[is_maximal]

    def _ends(
        self,
        symbols: np.ndarray,
        initial_state: int,
        starts: np.ndarray,
        limits: np.ndarray,
        exits: dict,
    ) -> np.ndarray:
        """Return the end of the longest match from ``initial_state`` for each start, or 0 if there is none.

        All match attempts advance together, one state at a time. Each is a (start index, next position) pair.
        """
        ends = np.zeros(len(starts), np.int64)
        pending = defaultdict(
            list, {initial_state: [np.stack([np.arange(len(starts)), starts])]}
        )
        for state, edges in enumerate(self._edges):
            if not pending[state]:
                continue
            start_idx, positions = attempts = _distinct_columns(pending.pop(state))
            if state == self._last:
                np.maximum.at(ends, start_idx, positions)
            elif state in self._wildcards:
                np.maximum.at(
                    ends,
                    start_idx,
                    self._jump(state, positions, limits[start_idx], *exits[state]),
                )
            else:
                next_symbols = np.where(
                    positions < limits[start_idx],
                    symbols.take(positions, mode="clip"),
                    NO_WORD,
                )
                for label, target in edges:
                    advanced = (
                        attempts
                        if label == NO_WORD
                        else attempts[:, next_symbols == label] + [[0], [1]]
                    )
                    if advanced.size:
                        pending[target].append(advanced)
        return ends

    def _exits(
        self, symbols: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> dict:
        """Map each wildcard to the keys of the positions where the rest of the template matches, and the match ends.

        A key is a position plus its limit, which distinguishes the end of one text from the start of the next.
        """
        exits: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        if not self._wildcards:
            return exits
        text_limits, first_start_idx = np.unique(limits, return_index=True)
        lengths = text_limits - starts[first_start_idx] + 1
        position_limits = np.repeat(text_limits, lengths)
        positions = (
            position_limits
            + np.arange(len(position_limits))
            - np.repeat(np.cumsum(lengths) - 1, lengths)
        )
        for state in reversed(self._wildcards):
            ends = self._ends(symbols, state + 1, positions, position_limits, exits)
            exits[state] = (positions + position_limits)[ends > 0], ends[ends > 0]
        return exits

    def _jump(
        self,
        state: int,
        positions: np.ndarray,
        limits: np.ndarray,
        keys: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Return the match end for each attempt that enters a wildcard at ``positions``, or 0 if there is none."""
        min_words, max_words = self._wildcards[state]
        max_positions = (
            limits if max_words is None else np.minimum(positions + max_words, limits)
        )
        low = np.searchsorted(keys, positions + min_words + limits)
        high = np.searchsorted(keys, max_positions + limits, "right")
        ends = np.append(ends, 0)
        if max_words is not None:
            match_ends = np.maximum.reduceat(
                ends, np.column_stack([low, high]).ravel()
            )[::2]
        elif self._last in self._reached_by(ANY_WORDS, NO_WORD, origin=state):
            match_ends = ends[high - 1]
        else:
            match_ends = ends[low]
        return np.where(low < high, match_ends, 0)

    @property
    def _last(self) -> int:
        return len(self._edges) - 1

    def _labels(self, text: str) -> list[int]:
        words = text.encode().translate(PUNCTUATION_SPLIT_TABLE).split()
        return [
            self._vocabulary.setdefault(word, len(self._vocabulary)) for word in words
        ]

    def _chain(self, state: int, labels: list[int]) -> list[int]:
        """Add a path from ``state`` with one edge per label and return all states on it."""
        path = [state]
        for label in labels:
            self._edges.append([])
            self._edges[path[-1]].append((label, self._last))
            path.append(self._last)
        return path

    def _merge(self, states: list[int]) -> None:
        self._edges.append([])
        for state in states:
            self._edges[state].append((NO_WORD, self._last))

    def _replaceable(self, pattern: str, max_wildcard_words: int | None) -> None:
        entry_state = self._last
        if bounds := re.fullmatch(
            r"\.\{(\d+)(?:,(\d*))?\}",
            {".*": ".{0,}", ".+": ".{1,}"}.get(pattern, pattern),
        ):
            min_words, max_words = bounds.groups(default=bounds[1])
            self._wildcards[entry_state] = Wildcard(
                int(min_words), int(max_words) if max_words else max_wildcard_words
            )
            self._chain(entry_state, [ANY_WORDS])
        else:
            self._merge(
                [
                    self._chain(entry_state, self._labels(alternative))[-1]
                    for alternative in pattern.split("|")
                ]
            )

    def _reached_by(self, *labels: int, origin: int = 0) -> set[int]:
        reachable = {origin}
        for state, edges in enumerate(self._edges):
            reachable |= {
                target
                for label, target in edges
                if state in reachable and label in labels
            }
        return reachable


def _distinct_columns(arrays: list[np.ndarray]) -> np.ndarray:
    return arrays[0] if len(arrays) == 1 else np.unique(np.hstack(arrays), axis=1)


def _scan_texts(
    automata: list[Automaton], labels: pa.Array, listed: pa.Array, texts: pa.Array
) -> pa.Array:
    words = tokenize_texts(texts, PUNCTUATION_SPLIT_TABLE)
    symbols = (
        pc.index_in(words.spelled(), listed).fill_null(OUT_OF_VOCABULARY).to_numpy()
    )
    match_spans = [np.empty((3, 0), np.int64)]
    for index, automaton in enumerate(automata):
        starts = automaton.possible_starts(symbols)
        match_starts, match_ends = automaton.run(
            symbols, starts, words.firsts[words.texts_of(starts) + 1]
        )
        match_spans.append(
            np.stack([match_starts, np.full(len(match_starts), index), match_ends])
        )
    match_starts, template_idx, match_ends = np.ascontiguousarray(
        np.unique(np.hstack(match_spans), axis=1)
    )
    text_idx = words.texts_of(match_starts)
    n_words = np.diff(words.firsts)
    running_max_end = np.maximum.accumulate(np.append(0, match_ends))
    n_covered = np.bincount(
        text_idx,
        running_max_end[1:] - np.maximum(running_max_end[:-1], match_starts),
        len(texts),
    )
    char_starts, char_ends = words.character_spans(match_starts, match_ends - 1)
    matches = to_struct_array(
        template=template_idx.astype(np.int32),
        label=labels.take(template_idx),
        first_word=match_starts - words.firsts[text_idx],
        n_words=match_ends - match_starts,
        start=char_starts,
        end=char_ends,
    )
    coverage = n_covered / np.maximum(n_words, 1)
    return to_struct_array(
        n_words=n_words,
        coverage=coverage,
        matches=group_by_text(text_idx, len(texts), matches),
    )
