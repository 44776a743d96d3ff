"""Suffix arrays by induced sorting, with numpy.

A suffix is smaller (S) or larger (L) than the next one.  The leftmost suffix of each
run of S suffixes is called LMS.  Once the LMS suffixes are in order, one pass from
the smallest character up puts all L suffixes in order, and one pass down all S
suffixes: each suffix is placed by the one that follows it in the text.  The same two
passes sort the LMS substrings in the first place.
"""

from __future__ import annotations

import numpy as np


def smaller_than_next(t: np.ndarray) -> np.ndarray:
    """For each place whether its suffix is smaller than the next; the last is, as an end of text."""
    starts = np.flatnonzero(np.r_[True, t[1:] != t[:-1]])
    values = t[starts]
    up = np.r_[values[:-1] < values[1:], True]
    return np.repeat(up, np.diff(np.r_[starts, len(t)]))


def _spread(t: np.ndarray, seeds: list[np.ndarray], smaller: np.ndarray, wanted: bool) -> list[list[np.ndarray]]:
    """Place the suffixes of one kind, bucket by bucket, from those that follow them.

    ``seeds`` has for each character the suffixes that are already in order.  For S
    suffixes everything runs backwards, from the largest character down.
    """
    queues: list[list[np.ndarray]] = [[] for _ in seeds]
    for c in range(len(seeds) - 1, -1, -1) if wanted else range(len(seeds)):
        at, own = 0, queues[c]
        # Repeats of one character follow each other inside their own bucket.
        while at < len(own):
            before = own[at][own[at] > 0] - 1
            again = before[(t[before] == c) & (smaller[before] == wanted)]
            if len(again):
                own.append(again)
            at += 1
        # In a bucket L suffixes come before S suffixes, so going either way the seeds are last.
        placed = np.concatenate([*own, seeds[c]]) if own else seeds[c]
        before = placed[placed > 0] - 1
        chars = t[before]
        keep = chars < c if wanted else chars > c
        before, chars = before[keep], chars[keep]
        if len(before):
            order = np.argsort(chars, kind="stable")
            before, chars = before[order], chars[order]
            cuts = np.flatnonzero(np.r_[True, chars[1:] != chars[:-1]])
            for a, b in zip(cuts, np.r_[cuts[1:], len(chars)]):
                queues[chars[a]].append(before[a:b])
    return queues


def _by_character(t: np.ndarray, places: np.ndarray, size: int) -> list[np.ndarray]:
    """Places split by their character, in the order given."""
    chars = t[places]
    order = np.argsort(chars, kind="stable")
    return np.split(places[order], np.searchsorted(chars[order], np.arange(1, size)))


def induce(t: np.ndarray, lms: np.ndarray, smaller: np.ndarray, size: int) -> np.ndarray:
    """All suffixes in order, from the LMS suffixes in order."""
    nothing = np.array([], np.int64)
    larger = _spread(t, _by_character(t, lms, size), smaller, False)
    larger_sorted = [np.concatenate(q) if q else nothing for q in larger]
    down = _spread(t, [x[::-1] for x in larger_sorted], smaller, True)
    parts = []
    for c in range(size):
        parts += [larger_sorted[c], *(x[::-1] for x in reversed(down[c]))]
    return np.concatenate(parts)


def name_substrings(words: np.ndarray, order: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Rank of each substring of ``order``, equal ones alike; ``length`` is by rank."""
    same = length[1:] == length[:-1]
    a, b = order[:-1], order[1:]
    for at in range(0, int(length.max(initial=0)), 8):
        open_ = np.flatnonzero(same & (length[1:] > at))
        left = np.minimum(length[1:][open_] - at, 8).astype(np.uint64)
        unused = np.uint64(64) - left * np.uint64(8)
        same[open_] = ((words[a[open_] + at] ^ words[b[open_] + at]) << unused) == 0
    return np.cumsum(np.r_[0, ~same]) if len(order) else order


def sort_names(names: np.ndarray, reach: int, step: int = 1) -> np.ndarray:
    """Ranks of the suffixes of a row of names, by their first ``reach`` names.

    Calls itself with names for twice as many substrings until all differ.
    """
    top = int(names.max(initial=0)) + 1
    if top == len(names) or step >= reach:
        return names
    following = np.zeros_like(names)
    following[:-step] = names[step:] + 1
    both = names * (top + 1) + following
    order = np.argsort(both)
    ranks = np.empty_like(names)
    ranks[order] = np.cumsum(np.r_[0, both[order][1:] != both[order][:-1]])
    return sort_names(ranks, reach, 2 * step)


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, in order of their first ``depth`` bytes at least.

    ``text`` must end with a zero byte, and no two zeros may stand side by side.
    """
    t = np.frombuffer(text, np.uint8)
    if len(t) < 2:
        return np.arange(len(t))
    smaller = smaller_than_next(t)
    lms = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(lms) or lms[-1] != len(t) - 1:
        lms = np.r_[lms, len(t) - 1]
    roughly = induce(t, lms, smaller, 256)
    place = np.full(len(t), -1, np.int32)
    place[lms] = np.arange(len(lms))
    # The last suffix is LMS but is placed by none.
    order = np.r_[len(t) - 1, roughly[place[roughly] >= 0]]
    order = order[np.r_[True, order[1:] != len(t) - 1]]
    length = np.diff(np.r_[lms, len(t) - 1]) + 1
    names = np.empty(len(lms), np.int64)
    names[place[order]] = name_substrings(byte_words(text), order, length[place[order]])
    # Each LMS substring moves on by two bytes or more.
    ranks = sort_names(names, depth // 2 + 1)
    return np.r_[len(t) - 1, induce(t, lms[np.argsort(ranks)], smaller, 256)]


def byte_words(text: bytes) -> np.ndarray:
    """At each place of ``text`` the next eight bytes as one number, zeros after the end."""
    padded = text + bytes(8)
    return np.ndarray(len(text), "<u8", padded, strides=(1,))


def common_prefixes(text: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each place of the text, whether ``depth`` bytes agree with the suffix that is next smaller.

    The answers are in text order (permuted), so the text is read from front to back.
    """
    before = np.full(len(text), -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    words = byte_words(text)
    places = np.flatnonzero((before >= 0) & (np.arange(len(text)) + depth <= len(text)) & (before + depth <= len(text)))
    for at in [*range(0, depth - 8, 8), depth - 8]:
        places = places[words[places + at] == words[before[places] + at]]
    agree = np.zeros(len(text), bool)
    agree[places] = True
    return agree
