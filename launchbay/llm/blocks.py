"""Token ids as compressed, checksummed blocks.

Three orders predict each id: the id that last followed the two before it,
the one that last followed the one before it, and all ids of the block so far
by their frequency. A range coder gives each prediction a share of its range.
The shares follow how often each was right so far in the block, for every mix
of how sure the two longer contexts are. Shares and frequencies are counted
anew at growing distances.

Every block starts from nothing, so that a damaged one harms no other. Blocks
of one length are coded side by side, an id of each at a time.

Layout, in little-endian 32-bit integers: ``TKB1``, the number of ids, of
blocks and of different ids possible, then the words and the CRC-32 of the
ids of every block, then the words of all blocks.
"""

from __future__ import annotations

import zlib
from functools import partial

import numpy as np

#: Ids of a block, at most.
BLOCK = 4096
#: Blocks that are encoded side by side, which bounds the memory this takes.
TOGETHER = 256
MAGIC = int.from_bytes(b"TKB1", "little")
MOST_IDS = 1 << 20
#: Contexts that each order tells apart, as a power of two.
SLOT_BITS = 11
#: Shares are parts of 2^12; each kind keeps 32 of them or more.
UNIT_BITS, LEAST = 12, 32

#: Kinds of id: as order 2 expects, as order 1 does, one seen before, a new one.
SECOND, FIRST, SEEN, NEW = range(4)
#: A follower is ``id * 4 + times``: how often in a row it was right, 3 at most.
STATES = 4 * 4

_u64 = np.uint64
_WORD, _UNIT, _LOW_WORD = _u64(32), _u64(UNIT_BITS), _u64((1 << 32) - 1)


class DamagedBlock(ValueError):
    """A block's ids don't match their checksum."""


def _stretches(length: int) -> list[tuple[int, int]]:
    """Parts of a block, between which its statistics are counted anew."""
    points = [p for k in range(length.bit_length()) if (p := 16 << k) < length]
    return list(zip([0, *points], [*points, length]))


def _slots(last: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slots of the contexts of order 2 and order 1."""
    mask = (1 << SLOT_BITS) - 1
    one = last * 0x9E3779B1
    return (one + before * 0x85EBCA6B) >> 15 & mask, one >> 16 & mask


def _shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each kind's share begins, and its size, from ``counts`` with a
    row of four kinds for each state of each block; both flat."""
    counts = counts.reshape(-1, 4) * 2 + np.array([1, 1, 1, 2])
    sizes = LEAST + counts * ((1 << UNIT_BITS) - 4 * LEAST) // counts.sum(axis=1, keepdims=True)
    sizes[:, NEW] += (1 << UNIT_BITS) - sizes.sum(axis=1)
    return (np.cumsum(sizes, axis=1) - sizes).astype(_u64).ravel(), sizes.astype(_u64).ravel()


def _small(values: np.ndarray) -> np.ndarray:
    """In 16 bits if they fit, which sort fastest."""
    return values.astype(np.uint16) if values.max(initial=0) < 1 << 16 else values


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place of sorted rows, where the run of equal values begins and
    ends."""
    length = values.shape[1]
    edge = np.ones((len(values), length + 1), bool)
    np.not_equal(values[:, 1:], values[:, :-1], out=edge[:, 1:-1])
    place = np.arange(length + 1, dtype=np.int32)
    begins = np.maximum.accumulate(np.where(edge, place, 0)[:, :-1], axis=1)
    ends = np.minimum.accumulate(np.where(edge, place, length)[:, :0:-1], axis=1)[:, ::-1]
    return begins, ends


def _expectations(ids: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What ``_decode_rows`` finds in each id's slot: whether it is that id,
    and the times."""
    order = np.argsort(_small(slots), axis=1, kind="stable")
    ranked, own = np.take_along_axis(ids, order, 1), np.take_along_axis(slots, order, 1)
    follows = np.zeros(ids.shape, bool)
    np.equal(own[:, 1:], own[:, :-1], out=follows[:, 1:])
    hit = ranked == 0
    hit[:, 1:] = np.where(follows[:, 1:], ranked[:, 1:] == ranked[:, :-1], hit[:, 1:])
    times = np.zeros(ids.shape, np.int8)
    for _ in range(3):
        times[:, 1:] = (times[:, :-1] + 1) * (hit[:, :-1] & follows[:, 1:])
        np.minimum(times, 3, out=times)
    back = partial(np.put_along_axis, indices=order, axis=1)
    hits, all_times = np.empty_like(hit), np.empty_like(times)
    back(hits, values=hit)
    back(all_times, values=times)
    return hits, all_times


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """``ids`` (below 2^20) in blocks of about equal length."""
    different = int(ids.max(initial=0)) + 1
    if different > MOST_IDS:
        raise ValueError(f"ids must be below {MOST_IDS}")
    count = -(-len(ids) // block)
    table = np.zeros((count, -(-len(ids) // max(count, 1))), np.int32)
    table.reshape(-1)[:len(ids)] = ids
    sizes, stored = [], []
    for first in range(0, count, TOGETHER):
        words, some = _encode_rows(table[first:first + TOGETHER], different)
        sizes.extend(some)
        stored.append(words.T[np.arange(len(words)) < some[:, None]].astype("<u4").tobytes())
    sums = [zlib.crc32(row.astype("<u4")) for row in table]
    head = [MAGIC, len(ids), count, different, *np.array([sizes, sums], np.int64).T.ravel()]
    return b"".join([np.array(head, "<u4").tobytes(), *stored])


def _encode_rows(table: np.ndarray, different: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of every row, a column for each, and their number."""
    blocks, length = table.shape
    earlier = np.zeros((blocks, length + 2), np.int64)
    earlier[:, 2:] = table
    second, first = [_expectations(table, slots) for slots in _slots(earlier[:, 1:-1], earlier[:, :-2])]
    del earlier
    order = np.argsort(_small(table), axis=1, kind="stable")
    begins, ends = [np.empty_like(table) for _ in range(2)]
    for found, ranked in zip((begins, ends), _runs(np.take_along_axis(table, order, 1))):
        np.put_along_axis(found, order, ranked, 1)

    counts, rows = np.zeros(blocks * STATES * 4, np.int64), np.arange(blocks)
    before = np.zeros((blocks, length + 1), np.int32)
    low, width = np.zeros(blocks, _u64), np.full(blocks, (1 << 64) - 1, _u64)
    words, sizes = np.zeros((length + 2, blocks), _u64), np.zeros(blocks, np.int64)
    for start, end in _stretches(length):
        now = slice(start, end)
        # Of the ids before this stretch, those smaller than each and equal to it.
        np.cumsum(order < start, axis=1, out=before[:, 1:])
        smaller = np.take_along_axis(before, begins[:, now], 1)
        equal = np.take_along_axis(before, ends[:, now], 1) - smaller
        kinds = np.where(second[0][:, now], SECOND, np.where(first[0][:, now], FIRST, np.where(equal > 0, SEEN, NEW)))
        cells = ((rows[:, None] * STATES + second[1][:, now] * 4 + first[1][:, now]) * 4 + kinds).T
        kinds = kinds.T
        shares = [share.take(cells) for share in _shares(counts)]
        totals = np.array([1, 1, max(start, 1), different], _u64).take(kinds)
        inner = np.where(kinds == SEEN, smaller.T, (kinds == NEW) * table[:, now].T).astype(_u64)
        spans = np.where(kinds == SEEN, equal.T, 1).astype(_u64)
        for below, share, total, inside, span in zip(*shares, totals, inner, spans):
            part = width >> _UNIT
            added = part * below
            part = part * share // total
            added += part * inside
            width = part * span
            low += added
            over = low < added
            if over.any():
                words[sizes[over] - 1, rows[over]] += _u64(1)
            full = (width <= _LOW_WORD).nonzero()[0]
            if len(full):
                words[sizes[full], full] = low[full] >> _WORD
                sizes[full] += 1
                low[full] <<= _WORD
                width[full] <<= _WORD
        counts += np.bincount(cells.ravel(), minlength=len(counts))
    words[sizes, rows], words[sizes + 1, rows] = low >> _WORD, low & _LOW_WORD
    # What ran over a word's 32 bits belongs to the word before it.
    for at in range(len(words) - 1, 0, -1):
        words[at - 1] += words[at] >> _WORD
    return words & _LOW_WORD, sizes + 2


def decode(data: bytes) -> np.ndarray:
    """The ids that ``encode`` was given. Raises ``DamagedBlock`` if a block
    doesn't match its checksum."""
    numbers = np.frombuffer(data, "<u4")
    if len(numbers) < 4 or numbers[0] != MAGIC:
        raise ValueError("not a table of token blocks")
    total, count, different = map(int, numbers[1:4])
    if not count:
        return np.zeros(0, "<u4")
    sizes, sums = numbers[4:4 + 2 * count].reshape(count, 2).astype(np.int64).T
    stored = numbers[4 + 2 * count:]
    if len(stored) != sizes.sum():
        raise DamagedBlock("words are missing")
    words = np.zeros((count, sizes.max() + 1), _u64)
    words[np.arange(words.shape[1]) < sizes[:, None]] = stored
    table = _decode_rows(np.ascontiguousarray(words.T), -(-total // count), different)
    damaged = [i for i, row in enumerate(table) if zlib.crc32(row) != sums[i]]
    if damaged:
        raise DamagedBlock(f"blocks {damaged} don't match their checksums")
    return table.reshape(-1)[:total]


def _decode_rows(words: np.ndarray, length: int, different: int) -> np.ndarray:
    blocks = words.shape[1]
    rows, most = np.arange(blocks), len(words) - 1
    gap, width, taken = words[0] << _WORD | words[1], np.full(blocks, (1 << 64) - 1, _u64), np.full(blocks, 2)
    columns, cells = np.zeros((length, blocks), np.int32), np.zeros((length, blocks), np.int32)
    followers, first_slot = np.zeros((2, blocks << SLOT_BITS), np.int64), rows << SLOT_BITS
    last, before, counts = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64), np.zeros(blocks * STATES * 4, np.int64)
    for start, end in _stretches(length):
        belows, shares = _shares(counts)
        bounds = [np.ascontiguousarray(belows[kind::4]) for kind in (FIRST, SEEN, NEW)]
        known = np.sort(columns[:start].T, axis=1) if start else np.zeros((blocks, 1), np.int32)
        begins, ends = [place.ravel() for place in _runs(known)]
        known, first_known = known.ravel(), rows * known.shape[1]
        for at in range(start, end):
            slots = [slot + first_slot for slot in _slots(last, before)]
            second, first = followers[0].take(slots[0]), followers[1].take(slots[1])
            state = rows * STATES + (second & 3) * 4 + (first & 3)
            part = width >> _UNIT
            from_first, from_seen, from_new = [gap >= part * bound.take(state) for bound in bounds]
            cell = state * 4 + from_first + from_seen + from_new
            gap = gap - part * belows.take(cell)
            width = part * shares.take(cell)
            second_id, first_id = second >> 2, first >> 2
            ids = np.where(from_first, first_id, second_id)
            new = from_new.nonzero()[0]
            if len(new):
                part = width[new] // _u64(different)
                ids[new] = spot = np.minimum(gap[new] // part, _u64(different - 1))
                gap[new] -= part * spot
                width[new] = part
            seen = (from_seen > from_new).nonzero()[0]
            if len(seen):
                part = width[seen] // _u64(max(start, 1))
                slot = first_known[seen] + np.minimum(gap[seen] // part, _u64(max(start, 1) - 1)).astype(np.int64)
                begin = begins.take(slot)
                ids[seen] = known.take(slot)
                gap[seen] -= part * begin.astype(_u64)
                width[seen] = part * (ends.take(slot) - begin).astype(_u64)
            fresh = ids << 2
            followers[0][slots[0]] = np.where(second_id == ids, np.minimum(second + 1, fresh + 3), fresh)
            followers[1][slots[1]] = np.where(first_id == ids, np.minimum(first + 1, fresh + 3), fresh)
            columns[at], cells[at] = ids, cell
            before, last = last, ids
            full = (width <= _LOW_WORD).nonzero()[0]
            if len(full):
                gap[full] = gap[full] << _WORD | words[np.minimum(taken[full], most), full]
                width[full] <<= _WORD
                taken[full] += 1
        counts += np.bincount(cells[start:end].ravel(), minlength=len(counts))
    return np.ascontiguousarray(columns.T).astype("<u4", copy=False)
