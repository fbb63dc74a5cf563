"""A weighted finite-state grammar for scoring abusive clauses.

Six small transducers are composed into a single transducer over word classes. The first two tag one
word of a clause as an insult or a threat, and the others weight that tag by its context. Weights
are multiplied along a path and summed across paths, so a clause scores the sum over all its tags.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

INSULT, THREAT = "INSULT", "THREAT"
ATTACK_TAGS = (INSULT, THREAT)

# The scope of each cue in words, followed by the multiplier applied to a tag in each context.
INTENT_REACH = 3
TARGET_REACH = 5
NEGATION_REACH = 4
ATTRIBUTION_REACH = 3
NO_INTENT_WEIGHT = 0.15
NO_TARGET_WEIGHTS = {INSULT: 0.5, THREAT: 0.02}
NEGATION_WEIGHT = 0.05
REPORTED_SPEECH_WEIGHT = 0.1

_MARKED = "marked"
# Word classes that can be the target of each attack tag.
_TARGETS = {INSULT: ("person", "object"), THREAT: ("person", "object", "owner")}

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    ``arcs`` yields ``(next_state, output, weight)`` for a given state and input symbol.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], Iterator[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def composed_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
        for first_state, intermediate, first_weight in first.arcs(state[0], symbol):
            for second_state, output, second_weight in second.arcs(
                state[1], intermediate
            ):
                yield (first_state, second_state), output, first_weight * second_weight

    def final_weight(state: tuple) -> float:
        return first.final(state[0]) * second.final(state[1])

    return Transducer((first.start, second.start), composed_arcs, final_weight)


def _insult_arcs(marked: bool, symbol: str) -> Iterator[Arc]:
    """Tag at most one abusive word per path as an insult."""
    yield marked, symbol, 1.0
    if symbol == "abuse" and not marked:
        yield True, INSULT, 1.0


def _threat_arcs(reach: int | str, symbol: str) -> Iterator[Arc]:
    """Tag one violent verb as a threat on paths with no insult tag.

    The tag gets full weight only in an imperative or after an intent cue.
    """
    if reach == _MARKED:
        if symbol != INSULT:
            yield _MARKED, symbol, 1.0
    elif symbol == INSULT:
        yield _MARKED, symbol, 1.0
    else:
        yield INTENT_REACH if symbol == "intent" else max(reach - 1, 0), symbol, 1.0
        if symbol == "harm":
            yield _MARKED, THREAT, 1.0 if reach else NO_INTENT_WEIGHT


def _target_arcs(state: tuple, symbol: str) -> Iterator[Arc]:
    """Match a tag to its target: a person near an insult, or one who is the object of a threat.

    A threat's object must directly follow the verb, or be an object pronoun that can precede it.
    The state holds the most recent person or unmatched tag, and its remaining scope in words.
    """
    pending, reach = state
    if symbol == INSULT:
        state = (_MARKED, 0) if reach else (INSULT, TARGET_REACH)
    elif symbol == THREAT:
        state = (_MARKED, 0) if reach and pending == "object" else (THREAT, 1)
    elif reach and symbol in _TARGETS.get(pending, ()):
        state = _MARKED, 0
    elif symbol in _TARGETS[INSULT] and pending not in (*ATTACK_TAGS, _MARKED):
        state = symbol, TARGET_REACH
    else:
        state = pending, max(reach - 1, 0)
    yield state, symbol, 1.0


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Downweight a tag that closely follows a negator or a negated belief verb.

    A pause or a second negator ends the negation scope.
    """
    if symbol == "negator":
        yield 0 if reach else NEGATION_REACH, symbol, 1.0
    elif symbol == "belief" and reach:
        yield NEGATION_REACH, symbol, 1.0
    elif symbol == "pause":
        yield 0, symbol, 1.0
    else:
        yield max(reach - 1, 0), symbol, (
            NEGATION_WEIGHT if reach and symbol in ATTACK_TAGS else 1.0
        )


def _reported_speech_arcs(state: tuple[bool, bool, str], symbol: str) -> Iterator[Arc]:
    """Downweight a tag inside quotation marks or after a speech verb attributed to someone else.

    Reported speech ends when a pause within it is directly followed by a reference to a person.
    """
    in_report, in_quotes, previous = state
    weight = (
        REPORTED_SPEECH_WEIGHT
        if (in_report or in_quotes) and symbol in ATTACK_TAGS
        else 1.0
    )
    if symbol == "speech" and previous != "self":
        in_report = True
    elif symbol == "person" and previous == "pause":
        in_report = False
    opens_report = (previous, symbol) == ("speech", "pause")
    previous = (
        symbol
        if symbol in ("self", "speech", "pause") and not opens_report
        else "other"
    )
    yield (in_report, in_quotes != (symbol == "quote"), previous), symbol, weight


def _attribution_arcs(tail: tuple[str, ...] | None, symbol: str) -> Iterator[Arc]:
    """Remember the words after the last pause, while they are few and hold no mark or self."""
    if symbol == "pause":
        tail = ()
    elif (
        tail is None
        or len(tail) == ATTRIBUTION_REACH
        or symbol in (*ATTACK_TAGS, "self")
    ):
        tail = None
    else:
        tail = (*tail, symbol if symbol == "speech" else "other")
    yield tail, symbol, 1.0


def _attribution_final_weight(tail: tuple[str, ...] | None) -> float:
    """Downweight a clause that ends with an attribution such as ", she said" or ", said the man"."""
    return REPORTED_SPEECH_WEIGHT if tail and "speech" in (tail[0], tail[-1]) else 1.0


ATTACK_TRANSDUCERS = (
    Transducer(False, _insult_arcs),
    Transducer(1, _threat_arcs, lambda reach: float(reach == _MARKED)),
    Transducer(
        (None, 0), _target_arcs, lambda state: NO_TARGET_WEIGHTS.get(state[0], 1.0)
    ),
)
MITIGATION_TRANSDUCERS = (
    Transducer(0, _negation_arcs),
    Transducer((False, False, "other"), _reported_speech_arcs),
    Transducer(None, _attribution_arcs, _attribution_final_weight),
)


class Grammar:
    """A composed cascade of transducers with a lazily built transition table."""

    def __init__(
        self,
        cascade: Iterable[Transducer] = ATTACK_TRANSDUCERS + MITIGATION_TRANSDUCERS,
    ) -> None:
        self._machine = reduce(compose, cascade)
        self._states, self._numbers = [self._machine.start], {self._machine.start: 0}
        self._arcs: dict[tuple[int, str], list[tuple[int, float, bool]]] = {}

    def weigh(self, clause: Iterable[tuple[str, float]]) -> float:
        """Score a clause of ``(word class, strength)`` pairs by summing the weights of all paths.

        Each tag is scaled by the tagged word's strength. Filler words are skipped, so they do not
        count towards any cue's scope.
        """
        state_weights = {0: 1.0}
        for symbol, strength in (word for word in clause if word[0] != "filler"):
            previous_weights, state_weights = state_weights, defaultdict(float)
            for state, path_weight in previous_weights.items():
                for next_state, weight, emits_tag in self._arcs_from(state, symbol):
                    state_weights[next_state] += (
                        path_weight * weight * (strength if emits_tag else 1.0)
                    )
        final_weight = self._machine.final
        return sum(
            path_weight * final_weight(self._states[state])
            for state, path_weight in state_weights.items()
        )

    def _arcs_from(self, state: int, symbol: str) -> list[tuple[int, float, bool]]:
        if (state, symbol) not in self._arcs:
            self._arcs[state, symbol] = [
                (self._number(next_state), weight, output in ATTACK_TAGS)
                for next_state, output, weight in self._machine.arcs(
                    self._states[state], symbol
                )
            ]
        return self._arcs[state, symbol]

    def _number(self, state: Hashable) -> int:
        if self._numbers.setdefault(state, len(self._states)) == len(self._states):
            self._states.append(state)
        return self._numbers[state]
