"""Periodic runs: stretches of text that repeat the same words over and over."""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def suffix_automaton(word_ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The automaton of all stretches of a sequence as ``links, lengths, prefixes``: each state's
    suffix link and longest stretch, and the state of each prefix. State 0 is the empty stretch."""
    links, lengths, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for word in word_ids:
        new = len(links)
        lengths.append(lengths[last] + 1)
        steps.append({})
        links.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = links[at]
        if at >= 0:
            target = steps[at][word]
            if lengths[target] != lengths[at] + 1:
                twin = len(links)
                lengths.append(lengths[at] + 1)
                steps.append(steps[target].copy())
                links.append(links[target])
                links[target] = twin
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = twin
                    at = links[at]
                target = twin
            links[new] = target
        prefixes.append(new)
        last = new
    return links, lengths, prefixes


class LastSeen:
    """Where each state's stretches ended last, as a link-cut tree over the suffix links.

    Preferred paths are splay trees ordered by length. All states of a path were last seen at
    the same place, which is kept at the root of its splay tree.
    """

    def __init__(self, links: list[int], lengths: list[int]):
        self.up, self.lengths = links[:], lengths
        self.left, self.right = [-1] * len(links), [-1] * len(links)
        self.seen = [-1] * len(links)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        top = x
        while (p := up[x]) >= 0 and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g >= 0 and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self.turn(p)
            elif inner:
                self.turn(x)
            top = g if inner else p
            self.turn(x)
        self.seen[x] = self.seen[top]

    def turn(self, x: int) -> None:
        """Lift ``x`` above its parent."""
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            child = left[p] = right[x]
            right[x] = p
        else:
            child = right[p] = left[x]
            left[x] = p
        if child >= 0:
            up[child] = p
        up[p], up[x] = x, g
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def access(self, state: int, place: int) -> list[tuple[int, int]]:
        """Mark ``state`` and all its suffixes as seen at ``place``. Returns the segments that were
        last seen together, longest first: the place, and the length of the longest stretch."""
        segments = []
        below, x = -1, state
        while x >= 0:
            self.splay(x)
            if self.right[x] >= 0:
                self.seen[self.right[x]] = self.seen[x]
            segments.append((self.seen[x], self.lengths[x]))
            self.right[x] = below
            below, x = x, self.up[x]
        self.splay(state)
        self.seen[state] = place
        return segments


def runs_in(word_ids: list[int], least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """All runs of one sequence as ``start, length, period``.

    A stretch of length d that ends here and d words earlier is a square. It lies in the
    segment last seen there, and only in that one if it isn't itself a repetition, so each
    period is the smallest of its run.
    """
    n, runs, ends = len(word_ids), [], {}
    links, lengths, prefixes = suffix_automaton(word_ids)
    last_seen = LastSeen(links, lengths)
    for i, state in enumerate(prefixes):
        segments = last_seen.access(state, i)
        for at, (seen, longest) in enumerate(segments):
            period = i - seen
            if seen < 0 or period > longest or ends.get(period, -1) >= i:
                continue
            if at + 1 < len(segments) and period <= segments[at + 1][1]:
                continue
            start, end = i - 2 * period + 1, i + 1
            while start and word_ids[start - 1] == word_ids[start - 1 + period]:
                start -= 1
            while end < n and word_ids[end] == word_ids[end - period]:
                end += 1
            ends[period] = end - 1
            if end - start >= max(least_words, least_repeats * period):
                runs.append((start, end - start, period))
    return runs


def repeating_parts(ids: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int]]:
    """``start, end`` of the parts that may hold runs; no run lies outside or across them.

    Every few words of a run come again one period away, which is at most the run's length by
    ``least_repeats``. Words for which that can't be are cut off until nothing changes.
    """
    gram = min(max(least_words, least_repeats * q) - 2 * q + 1 for q in range(1, least_words + 1))
    if len(ids) < max(least_words, least_repeats):
        return []
    keys = np.zeros(len(ids) - gram + 1, np.uint64)
    for i in range(gram):  # equal words give equal keys; a chance match only leaves more to search
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + len(keys)].astype(np.uint64) + np.uint64(1)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return []
    gaps = np.where(same, np.diff(order), len(ids) + 1)
    nearest = np.full(len(keys), len(ids) + 1)
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    live = nearest <= len(ids)
    for _ in range(32):  # each round only cuts off more, so any number of them is right
        edges = np.flatnonzero(np.diff(np.concatenate([[0], live, [0]])))
        starts, ends = edges[::2], edges[1::2] + gram - 1
        room = np.zeros(len(keys), np.int64)
        room[live] = np.repeat(ends - starts, edges[1::2] - starts)
        still = live & (nearest * least_repeats <= room) & (room >= least_words)
        if (still == live).all():
            break
        live = still
    return list(zip(starts.tolist(), ends.tolist()))


def find_runs(words: list, least_words: int = 6, least_repeats: int = 4) -> list[tuple[int, int, int]]:
    """All runs among ``words`` as ``start, length, period``, by start, then period: stretches with
    the smallest period ``period`` that can't be extended and are at least ``least_words`` and
    ``least_repeats`` periods long."""
    numbers = dict(zip(dict.fromkeys(words), count()))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = []
    for start, end in repeating_parts(ids, least_words, least_repeats):
        found += [(start + s, length, period) for s, length, period in runs_in(ids[start:end].tolist(), least_words, least_repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """``words`` with only the first period left of every run."""
    dropped = np.zeros(len(words), bool)
    for start, length, period in runs:
        dropped[start + period : start + length] = True
    return [w for w, gone in zip(words, dropped) if not gone] if runs else words


def collapse_runs(text: Column, least_words: int = 6, least_repeats: int = 4) -> Column:
    """The periodic runs of ``text`` and the text without their repetitions: a struct of ``runs``
    (an array of ``start, length, period``, by start, then period, counted in words from 0) and
    ``collapsed``, the words left, with one space between them.

    Words are separated by ASCII white space. Whole texts are searched. Null, empty and blank texts
    have no runs and collapse to an empty text. Every row is judged by itself, so repeated rows
    get equal results. A worker holds one text's automaton at a time, and only of its parts
    that repeat: some 500 bytes for each of their words.
    """

    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapsed(texts: pd.Series) -> pd.DataFrame:
        all_runs, left = [], []
        for text in texts:
            words = text.encode().split() if isinstance(text, str) else []
            runs = find_runs(words, least_words, least_repeats)
            all_runs.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            left.append(b" ".join(without_repeats(words, runs)).decode())
        return pd.DataFrame({"runs": pd.Series(all_runs, dtype=object), "collapsed": pd.Series(left, dtype=object)})

    return collapsed(text)
