"""A sorted vocabulary as a minimal acyclic transducer.

Terms share their beginnings and their endings, so a vocabulary takes a few bytes a
term. What a term's letters put out adds up to its place in the sorted vocabulary, and
a place leads back to its term.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Transducer:
    """Terms and their places in byte order, from 0.

    ``keys`` holds ``state << 8 | byte`` of every step in ascending order, ``to`` where it
    leads, ``skips`` how many terms sort before all that go on there, and ``ends`` which
    states end a term."""

    def __init__(self, keys: np.ndarray, to: np.ndarray, skips: np.ndarray, ends: np.ndarray, start: int):
        self.keys, self.to, self.skips, self.ends, self.start = keys, to, skips, ends, start

    def __len__(self) -> int:
        """How many terms there are: those up to the last, which takes every last step."""
        state, n = self.start, 0
        while True:
            first, last = np.searchsorted(self.keys, (state << 8, (state + 1) << 8))
            if first == last:
                return n + int(self.ends[state])
            n += int(self.skips[last - 1])
            state = int(self.to[last - 1])

    @classmethod
    def build(cls, terms: Sequence[bytes]) -> Transducer:
        """From distinct terms in ascending order. A state is settled once no later term can
        pass it, and equal states become one."""
        known: dict[tuple, int] = {}
        below: list[int] = []
        path: list[tuple[bool, list[int], list[int]]] = [(False, [], [])]
        before = b""

        def settle(depth: int) -> None:
            while len(path) > depth:
                ends, letters, to = path.pop()
                state = known.setdefault((ends, tuple(letters), tuple(to)), len(known))
                if state == len(below):
                    below.append(ends + sum(below[t] for t in to))
                path[-1][2].append(state)

        for term in terms:
            shared = 0
            while shared < min(len(before), len(term)) and before[shared] == term[shared]:
                shared += 1
            settle(shared + 1)
            for letter in term[shared:]:
                path[-1][1].append(letter)
                path.append((False, [], []))
            path[-1] = (True, *path[-1][1:])
            before = term
        settle(1)
        known[(*path[0][:1], *map(tuple, path[0][1:]), "start")] = start = len(known)
        keys, to, skips = [], [], []
        for state, (ends, letters, next_, *_) in enumerate(known):
            passed = int(ends)
            for letter, t in zip(letters, next_):
                keys.append(state << 8 | letter)
                to.append(t)
                skips.append(passed)
                passed += below[t]
        ends = np.fromiter((k[0] for k in known), bool, len(known))
        return cls(np.array(keys, np.int64), np.array(to, np.int32), np.array(skips, np.int32), ends, start)

    def places(self, terms: Sequence[bytes]) -> np.ndarray:
        """The place of each term, or -1 where it isn't in the vocabulary. All terms take
        one step at a time together."""
        out = np.full(len(terms), -1, np.int64)
        size = np.fromiter(map(len, terms), np.int64, len(terms))
        data = np.frombuffer(b"".join(terms), np.uint8).astype(np.int64)
        first = np.cumsum(size) - size
        going, state, place = np.arange(len(terms)), np.full(len(terms), self.start), np.zeros(len(terms), np.int64)
        step = 0
        while len(going):
            done = size[going] == step
            out[going[done]] = np.where(self.ends[state[done]], place[done], -1)
            going, state, place = going[~done], state[~done], place[~done]
            if not len(self.keys):
                break
            wanted = state.astype(np.int64) << 8 | data[first[going] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            found = self.keys[at] == wanted
            going, at = going[found], at[found]
            state, place = self.to[at], place[found] + self.skips[at]
            step += 1
        return out

    def term(self, place: int) -> bytes:
        """The term at a place."""
        state, out = self.start, bytearray()
        while place or not self.ends[state]:
            first, last = np.searchsorted(self.keys, (state << 8, (state + 1) << 8))
            at = first + int(np.searchsorted(self.skips[first:last], place, "right")) - 1
            out.append(int(self.keys[at]) & 255)
            place -= int(self.skips[at])
            state = int(self.to[at])
        return bytes(out)
