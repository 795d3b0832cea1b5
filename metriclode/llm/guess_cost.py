"""Estimate the guesses needed to crack a string from its minimum-cost segmentation into patterns.

Based on zxcvbn (Wheeler, 2016). All costs are log10 of the number of guesses, so segment costs are
additive and finding the minimum-cost segmentation is a shortest-path problem.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

MIN_WORD_LENGTH = 3
# Word length is unbounded. Longer words are looked up by a prefix of this length.
MAX_KEY_LENGTH = 20

# Common passwords and placeholders that attackers try first.
COMMON_WORDS = frozenset("""
    abc admin api changeme default demo dragon dummy example false foo guest hello here hidden
    iloveyou key letmein login master monkey none null pass passwd password placeholder redacted
    required root sample secret string sunshine test todo token true undefined user value welcome
    your
    """.split())
# Common leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = ("4@3105$7", "aaeiosst")
_UNLEET_TABLE = str.maketrans(*LEET_SUBSTITUTIONS)
# US keyboard rows, unshifted and shifted. A leading space pads for a wide key.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
# (row, column) offsets from a key to its six adjacent keys.
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
_KEY_POSITIONS = {
    key: (row, column, is_shifted)
    for is_shifted, rows in enumerate((_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}

_NUM_YEARS = 150
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-./_]?){_MONTH}\3{_DAY}"
)
_FULL_YEAR = re.compile("19[0-9]{2}|20[0-4][0-9]")

# Up to this many rotations of a repeated unit, it is faster to compute each cost directly.
_FEW_TURNS = 4

_BINARY_CHOICE_COST = math.log10(2)
# Each segment after the first adds the cost of choosing one of the five pattern types.
SEGMENT_JOIN_COST = math.log10(5)


class Segment(NamedTuple):
    """A span of a string, with the pattern it matches and its guess cost under that pattern."""

    start: int
    end: int
    pattern: str
    cost: float


# Extendable keyboard walks or repeats, oldest first, as (start, cost excluding the length term).
_StartCandidates = list[tuple[int, float]]
_PruneFn = Callable[[_StartCandidates, int], _StartCandidates]
_CostFn = Callable[[str], float]


def min_cost_segmentation(
    value: str, word_costs: Mapping[str, float]
) -> tuple[float, list[Segment]]:
    """Return the minimum guess cost of a string and a segmentation that achieves it."""
    return _solve_segmentation(value, word_costs, _make_unit_cost_fn(word_costs))


def _make_unit_cost_fn(word_costs: Mapping[str, float]) -> _CostFn:
    @lru_cache(maxsize=1 << 12)
    def unit_cost(unit: str) -> float:
        return _solve_segmentation(unit, word_costs, unit_cost)[0]

    return unit_cost


def _solve_segmentation(
    value: str, word_costs: Mapping[str, float], cost_fn: _CostFn
) -> tuple[float, list[Segment]]:
    def prune_dominated(candidates: _StartCandidates, end: int) -> _StartCandidates:
        """Drop each candidate for which another is at least as cheap at ``end`` and all later ends.

        The length term is logarithmic, so an older candidate's penalty shrinks but stays positive.
        """
        frontier, min_total = [], math.inf
        for start, cost in candidates:
            if (
                total := prefix_costs[start] + cost + math.log10(end - start)
            ) < min_total:
                while (
                    frontier
                    and prefix_costs[frontier[-1][0]] + frontier[-1][1]
                    >= prefix_costs[start] + cost
                ):
                    frontier.pop()
                frontier.append((start, cost))
                min_total = total
        return frontier

    prefix_costs = [-SEGMENT_JOIN_COST]
    backpointers = [None]
    brute_force = Segment(0, 0, "brute_force", 0.0)
    matches_by_end = _matches_by_end(value, word_costs, cost_fn, prune_dominated)
    for end, (character, matches) in enumerate(zip(value, matches_by_end), 1):
        # The cheapest brute-force segment ending here either extends the previous one or restarts.
        if prefix_costs[end - 1] < prefix_costs[brute_force.start] + brute_force.cost:
            brute_force = brute_force._replace(start=end - 1, cost=0.0)
        brute_force = brute_force._replace(
            end=end, cost=brute_force.cost + character_cost(character)
        )
        best_match = min(
            [brute_force, *matches],
            key=lambda match: prefix_costs[match.start] + match.cost,
        )
        prefix_costs.append(
            prefix_costs[best_match.start] + SEGMENT_JOIN_COST + best_match.cost
        )
        backpointers.append(best_match)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return max(prefix_costs[-1], 0.0), segments[::-1]


def character_cost(character: str) -> float:
    """Return the brute-force cost of a character: log10 of the size of its character class.

    The classes are digits, letters of one case, ASCII symbols and non-ASCII (assumed size 100).
    """
    if not character.isascii():
        return 2.0
    return math.log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def pattern_matches(value: str, word_costs: Mapping[str, float]) -> Iterator[Segment]:
    """Return every segment that matches a word, a date, a keyboard walk or a repeat."""
    matches_by_end = _matches_by_end(
        value,
        word_costs,
        _make_unit_cost_fn(word_costs),
        lambda candidates, _: candidates,
    )
    return chain.from_iterable(matches_by_end)


def _matches_by_end(
    value: str, word_costs: Mapping[str, float], cost_fn: _CostFn, prune_fn: _PruneFn
) -> Iterator[list[Segment]]:
    """Yield the matches ending at each character. ``prune_fn`` filters walks and repeats."""
    word_and_date_matches = defaultdict(list)
    for match in chain(_match_words(value, word_costs), _match_dates(value)):
        word_and_date_matches[match.end].append(match)
    walks_and_repeats = zip(
        _match_keyboard_walks(value, prune_fn),
        _match_repeats(value, word_costs, cost_fn, prune_fn),
    )
    for end, (walks, repeats) in enumerate(walks_and_repeats, 1):
        yield word_and_date_matches.pop(end, []) + walks + repeats


def _match_words(value: str, word_costs: Mapping[str, float]) -> Iterator[Segment]:
    for start, end, word in chain(
        word_candidates(value), _find_long_words(value, word_costs)
    ):
        common_word_cost = (
            math.log10(len(COMMON_WORDS)) if word in COMMON_WORDS else math.inf
        )
        if (cost := min(common_word_cost, word_costs.get(word, math.inf))) < math.inf:
            yield Segment(
                start, end, "word", cost + _variation_cost(value[start:end], word)
            )


def word_candidates(value: str) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, key)`` for dictionary lookups of short, normalized substrings.

    Keys are lowercased and have leetspeak substitutions reversed.
    """
    normalized = _normalize_leet(value)
    for letter_run in re.finditer(r"[^\W\d_]+", normalized):
        for start in range(*letter_run.span()):
            for end in range(
                start + MIN_WORD_LENGTH,
                min(start + MAX_KEY_LENGTH, letter_run.end()) + 1,
            ):
                yield start, end, normalized[start:end]


def _find_long_words(
    value: str, word_costs: Mapping[str, float]
) -> Iterator[tuple[int, int, str]]:
    if len(value) > MAX_KEY_LENGTH:
        normalized = _normalize_leet(value)
        for word in (word for word in word_costs if len(word) > MAX_KEY_LENGTH):
            start = -1
            while (start := normalized.find(word, start + 1)) >= 0:
                yield start, start + len(word), word


def _normalize_leet(value: str) -> str:
    return "".join(character.lower()[0] for character in value).translate(_UNLEET_TABLE)


def _variation_cost(original: str, word: str) -> float:
    """Return the extra cost of leetspeak and capitalization.

    Each substitution or uppercase letter doubles the guesses. An all-caps word counts only once.
    """
    num_uppercase = 1 if original.isupper() else sum(map(str.isupper, original))
    return _BINARY_CHOICE_COST * (
        num_uppercase + len(word) - sum(map(str.isalpha, original))
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for start in (match.start() for match in re.finditer("(?=[0-9]{2})", value)):
        if year := _FULL_YEAR.match(value, start):
            yield Segment(start, year.end(), "date", math.log10(_NUM_YEARS))
        for end in range(start + 6, min(start + 10, len(value)) + 1, 2):
            if _DATE.fullmatch(value, start, end):
                num_formats = 3 if value[start:end].isdigit() else 12
                yield Segment(
                    start, end, "date", math.log10(365 * _NUM_YEARS * num_formats)
                )


def _match_keyboard_walks(value: str, prune_fn: _PruneFn) -> Iterator[list[Segment]]:
    """Yield the walks of three or more adjacent keys that end at each character.

    The cost of a walk covers its first key, length, direction changes and shift toggles.
    """
    first_key_cost = math.log10(len(_KEY_POSITIONS))
    turn_cost = math.log10(len(_ADJACENT_KEY_OFFSETS))
    walks, two_key_walk, direction, curr_pos = [], [], None, None
    for end, key in enumerate(value, 1):
        prev_pos = curr_pos
        curr_pos = _KEY_POSITIONS.get(key)
        step = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if step in _ADJACENT_KEY_OFFSETS:
            shift_cost = (prev_pos[2] != curr_pos[2]) * _BINARY_CHOICE_COST
            step_cost = (step != direction) * turn_cost + shift_cost
            walks = prune_fn(
                [(start, cost + step_cost) for start, cost in walks + two_key_walk], end
            )
            two_key_walk, direction = [
                (end - 2, first_key_cost + turn_cost + shift_cost)
            ], step
        else:
            walks, two_key_walk = [], []
        yield [
            Segment(start, end, "keyboard_walk", cost + math.log10(end - start))
            for start, cost in walks
        ]


def _match_repeats(
    value: str, word_costs: Mapping[str, float], cost_fn: _CostFn, prune_fn: _PruneFn
) -> Iterator[list[Segment]]:
    """Yield the repeats that end at each character.

    The cost of a repeat is the minimum cost of its unit plus log10 of the repeat count.
    """
    pending_by_end = defaultdict(list)
    for run_start, run_end, period in _find_periodic_runs(value):
        offsets = range(min(period, run_end - run_start - 2 * period + 1))
        costs = _rotation_costs(
            value[run_start : run_start + period], offsets, word_costs, cost_fn
        )
        for start, cost in enumerate(costs, run_start):
            pending_by_end[start + 2 * period].append((period, run_end, cost, []))
    for end in range(1, len(value) + 1):
        matches = []
        for period, run_end, cost, prev_candidates in pending_by_end.pop(end, ()):
            candidates = prune_fn([*prev_candidates, (end - 2 * period, cost)], end)
            for start, _ in candidates:
                matches.append(
                    Segment(
                        start, end, "repeat", cost + math.log10((end - start) / period)
                    )
                )
            if end + period <= run_end:
                pending_by_end[end + period].append((period, run_end, cost, candidates))
        yield sorted(matches)


def _rotation_costs(
    unit: str, offsets: range, word_costs: Mapping[str, float], cost_fn: _CostFn
) -> Iterator[float]:
    """Yield the cost of ``unit`` rotated by each of ``offsets``.

    A character that no pattern covers is always brute-forced, so the costs on either side of it
    are additive. A rotation therefore costs as much as the cyclic string, plus the cost added by
    cutting it between the two nearest uncovered characters. Rotations are evaluated individually
    only if there are few of them or the unit has no uncovered character.
    """
    period, tripled_unit = len(unit), unit * 3
    uncovered = (
        _uncovered_positions(tripled_unit, period, word_costs)
        if len(offsets) > _FEW_TURNS
        else []
    )
    if not uncovered:
        yield from (
            cost_fn(tripled_unit[offset : offset + period]) for offset in offsets
        )
        return
    cycle_cost = cost_fn(
        tripled_unit[uncovered[0] : uncovered[0] + period + 1]
    ) - character_cost(tripled_unit[uncovered[0]])
    uncovered = [uncovered[-1] - period, *uncovered, uncovered[0] + period]
    for cut in (period + offset for offset in offsets):
        next_idx = bisect_left(uncovered, cut)
        left = tripled_unit[uncovered[next_idx - 1] : cut]
        right = tripled_unit[cut : uncovered[next_idx] + 1]
        yield cycle_cost + cost_fn(left) + cost_fn(right) - cost_fn(left + right)


def _uncovered_positions(
    tripled_unit: str, period: int, word_costs: Mapping[str, float]
) -> list[int]:
    """Return the positions in the middle copy of the unit that no pattern covers in any rotation."""
    walks = chain.from_iterable(
        _match_keyboard_walks(tripled_unit, lambda candidates, _: candidates[-1:])
    )
    inner_runs = (run for run in _find_periodic_runs(tripled_unit) if run[2] < period)
    covered = bytearray(len(tripled_unit))
    for start, end, *_ in chain(
        _match_words(tripled_unit, word_costs),
        _match_dates(tripled_unit),
        walks,
        inner_runs,
    ):
        covered[start:end] = b"\1" * (end - start)
    return [pos for pos in range(period, 2 * period) if not covered[pos]]


def _find_periodic_runs(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and smallest period of each maximal run of at least two periods."""
    reversed_value = value[::-1]
    known_run_ends: dict[tuple[int, int], int] = {}
    for period in range(1, len(value) // 2 + 1):
        # Any run with this period covers a sampled position whose character recurs a period later.
        end = 0
        for pos in range(0, len(value) - period, period):
            if value[pos] != value[pos + period] or pos + period < end:
                continue
            if end := known_run_ends.pop((period, pos), 0):
                continue
            start = pos - _common_prefix_length(
                reversed_value, len(value) - pos - period, len(value) - pos
            )
            end = pos + period + _common_prefix_length(value, pos, pos + period)
            if end - start >= 2 * period:
                yield start, end, period
                for multiple in range(2 * period, (end - start) // 2 + 1, period):
                    known_run_ends[multiple, start + -start % multiple] = end


def _common_prefix_length(value: str, left: int, right: int) -> int:
    """Return the common prefix length of ``value[left:]`` and ``value[right:]``, for left < right."""
    length, step = 0, 1
    while step:
        if value.startswith(
            value[left + length : left + length + step], right + length
        ):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length
