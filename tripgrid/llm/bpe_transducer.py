"""Byte-pair encoding compiled to a deterministic transducer that emits token counts.

A token sequence is the encoding of its bytes if and only if no merge rule would have applied
across a token boundary; see Berglund, Martens and van der Merwe, "Constructing a BPE
tokenization DFA" (2024). An automaton can therefore track hypotheses about token boundaries and
prune those that violate this rule. Each deterministic state is the set of active hypotheses with
their pending token counts, and each transition emits the count that all of them have completed.

The full automaton is far too large to build, so transitions are compiled lazily on first use.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence

import numpy as np

# Input symbols: a byte, a byte plus OPENS_PIECE at a boundary no token may cross, or END of text.
OPENS_PIECE, END = 256, 512
START_STATE = 1

_PAGE_SIZE = 16
_PAGES_PER_STATE = END // _PAGE_SIZE + 1
_COUNT_BITS = 8
_INFINITE_RANK = 1 << 30
_MAX_TOKEN_SENTINEL = b"\xff" * 256

# A hypothesis: the prefix of an incomplete token and a bitmask of its candidate tokens. At a token
# boundary, the prefix is empty and the second element is the previous token's id instead.
Guess = tuple[bytes, int]
State = tuple[tuple[int, int], ...]


class MergeRules:
    """Ranked BPE merge rules, with token ids assigned in lexicographic byte order."""

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        tokens = sorted(
            [bytes([byte]) for byte in range(256)] + [b"".join(m) for m in merges]
        )
        token_ids = {token: index for index, token in enumerate(tokens)}
        self.tokens = tokens
        self._rank = np.full(len(tokens), -1, np.int32)
        self._left, self._right = np.tile(
            np.arange(len(tokens), dtype=np.int32), (2, 1)
        )
        vocab = {token for token in tokens if len(token) == 1}
        for rank, (left, right) in enumerate(merges):
            if left + right in vocab or not {left, right} <= vocab:
                raise ValueError(
                    "Each merge must make a new token from two earlier ones"
                )
            vocab.add(left + right)
            token_id = token_ids[left + right]
            self._rank[token_id] = rank
            self._left[token_id], self._right[token_id] = (
                token_ids[left],
                token_ids[right],
            )
        merged_ids = np.flatnonzero(self._rank >= 0)
        self._by_left = merged_ids[np.argsort(self._left[merged_ids], kind="stable")]
        self._left_offsets = np.searchsorted(
            self._left[self._by_left], np.arange(len(tokens) + 1)
        )
        self._edges: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def starting_with(self, prefix: bytes) -> range:
        """Return the id range of the tokens that start with ``prefix``."""
        start = bisect_left(self.tokens, prefix)
        return range(
            start, bisect_right(self.tokens, prefix + _MAX_TOKEN_SENTINEL, start)
        )

    def followers(self, token_id: int, byte: int) -> int:
        """Return a bitmask of the tokens starting with ``byte`` that may follow ``token_id``.

        As two adjacent tokens are built, successively longer subtokens meet at their boundary. The
        pair is valid unless two such subtokens would merge before either is merged into its own
        token. Ties go to the leftmost merge. Any token may follow token id -1.
        """
        candidates = self.starting_with(bytes([byte]))
        min_ranks = np.full(len(candidates), _INFINITE_RANK + 1, np.int32)
        rank_limit = _INFINITE_RANK
        while token_id >= 0 and rank_limit >= 0:
            merged_ids = self._by_left[
                self._left_offsets[token_id] : self._left_offsets[token_id + 1]
            ]
            subtokens = self._right[merged_ids] - candidates.start
            ranks = self._rank[merged_ids]
            is_applicable = (
                (ranks < rank_limit) & (subtokens >= 0) & (subtokens < len(candidates))
            )
            np.minimum.at(min_ranks, subtokens[is_applicable], ranks[is_applicable])
            token_id, rank_limit = self._right[token_id], self._rank[token_id]
        subtokens, merge_ranks = self._left_edges(byte, candidates)
        is_allowed = (min_ranks[subtokens] > merge_ranks).all(axis=0)
        return int.from_bytes(np.packbits(is_allowed, bitorder="little"), "little")

    def _left_edges(self, byte: int, token_ids: range) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's leftmost subtokens, longest first, and their parent merge ranks."""
        if byte not in self._edges:
            subtokens = [np.array(token_ids)]
            merge_ranks = [np.full(len(token_ids), _INFINITE_RANK, np.int32)]
            while (ranks := self._rank[subtokens[-1]]).max() >= 0:
                subtokens.append(self._left[subtokens[-1]])
                merge_ranks.append(ranks)
            self._edges[byte] = np.stack(subtokens) - token_ids.start, np.stack(
                merge_ranks
            )
        return self._edges[byte]


class CountingTransducer:
    """A lazily compiled token-counting transducer, stored as a sparse transition table."""

    def __init__(self, rules: MergeRules) -> None:
        self.rules = rules
        self._guesses: list[Guess] = [(b"", -1)]
        self._guess_numbers = {self._guesses[0]: 0}
        self._guess_steps: dict[int, tuple[int | None, int | None]] = {}
        self._states: list[State] = [(), ((0, 0),)]
        self._state_numbers = {self._states[START_STATE]: START_STATE}
        # Transitions are indexed in pages of 16 symbols. Zero means not yet compiled.
        self._pages = np.zeros(1024 * _PAGES_PER_STATE, np.int32)
        self._transitions = np.zeros(1024 * _PAGE_SIZE, np.int32)
        self._used = _PAGE_SIZE

    @property
    def state_count(self) -> int:
        """The number of states compiled so far."""
        return len(self._states)

    def run(
        self, symbols: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each column of ``symbols`` from its own state; return final states and token counts."""
        counts = np.zeros(len(states), np.int32)
        for page, slot in zip(symbols // _PAGE_SIZE, symbols % _PAGE_SIZE):
            pages = states * _PAGES_PER_STATE + page
            transitions = self._transitions.take(self._pages.take(pages) + slot)
            if not transitions.all():
                missing = np.flatnonzero(transitions == 0)
                transitions[missing] = list(
                    map(self._compile, pages[missing].tolist(), slot[missing].tolist())
                )
            states = transitions >> _COUNT_BITS
            counts += transitions & (1 << _COUNT_BITS) - 1
        return states, counts

    def _compile(self, page: int, slot: int) -> int:
        if not self._pages[page]:
            self._pages[page] = self._used
            self._used += _PAGE_SIZE
            self._transitions = _ensure_capacity(self._transitions, self._used)
        index = self._pages[page] + slot
        if not self._transitions[index]:
            state_id, symbol_page = divmod(page, _PAGES_PER_STATE)
            next_state, emitted = self._step(
                self._states[state_id], symbol_page * _PAGE_SIZE + slot
            )
            next_state_id = _numbered(next_state, self._states, self._state_numbers)
            self._pages = _ensure_capacity(
                self._pages, len(self._states) * _PAGES_PER_STATE
            )
            self._transitions[index] = next_state_id << _COUNT_BITS | emitted
        return self._transitions[index]

    def _step(self, state: State, symbol: int) -> tuple[State, int]:
        """Return the next state and the emitted token count.

        A state's last hypothesis has just completed a token, and is correct if the piece ends here.
        """
        flushed = 0
        if symbol >= OPENS_PIECE:
            flushed = state[-1][1]
            state = self._states[START_STATE]
        if symbol == END:
            return state, flushed
        continuing, completed = [], []
        for hypothesis_id, pending in state:
            continuing_id, completed_id = self._step_guess(
                hypothesis_id, symbol % OPENS_PIECE
            )
            if continuing_id is not None:
                continuing.append((continuing_id, pending))
            if completed_id is not None:
                completed.append((completed_id, pending + 1))
        active = continuing + completed
        confirmed = min(pending for _, pending in active)
        return (
            tuple(
                (hypothesis_id, pending - confirmed)
                for hypothesis_id, pending in active
            ),
            flushed + confirmed,
        )

    def _step_guess(
        self, hypothesis_id: int, byte: int
    ) -> tuple[int | None, int | None]:
        """Return hypothesis ids for continuing and ending the token at ``byte`` (None if invalid)."""
        key = hypothesis_id << 8 | byte
        if key not in self._guess_steps:
            prefix, candidates = self._guesses[hypothesis_id]
            next_prefix = prefix + bytes([byte])
            token_ids = self.rules.starting_with(next_prefix)
            if prefix:
                candidates >>= token_ids.start - self.rules.starting_with(prefix).start
                candidates &= (1 << len(token_ids)) - 1
            else:
                candidates = self.rules.followers(candidates, byte)
            can_end = (
                candidates & 1 and self.rules.tokens[token_ids.start] == next_prefix
            )
            self._guess_steps[key] = (
                (
                    self._guess((next_prefix, candidates - can_end))
                    if candidates - can_end
                    else None
                ),
                self._guess((b"", token_ids.start)) if can_end else None,
            )
        return self._guess_steps[key]

    def _guess(self, hypothesis: Guess) -> int:
        return _numbered(hypothesis, self._guesses, self._guess_numbers)


def _numbered(item: tuple, items: list, item_ids: dict) -> int:
    item_id = item_ids.setdefault(item, len(items))
    if item_id == len(items):
        items.append(item)
    return item_id


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return (
        table if len(table) >= size else np.concatenate([table, np.zeros_like(table)])
    )
