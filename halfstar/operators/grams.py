"""Extraction of the substrings that any regex match must contain, as an AND of OR clauses.

This is the reduction behind trigram indexes for code search (Cox, 2012), using n-grams of any
length up to a limit. `[Ss]aga.*(7|eight)` requires ("Saga" OR "saga") AND ("7" OR "eight").

Patterns use Java syntax. Those within the subset that Java and Python share are parsed with
Python's parser. Any other pattern yields no constraints, which is always safe.
"""

import re
import warnings
from collections.abc import Iterable
from itertools import product
from re import _parser
from typing import NamedTuple

MAX_GRAM = 32
MAX_CHOICES = 16
ESCAPE = r"\\(?:[^A-Za-z0-9]|[dDsSwWtnrf])"
SHARED_SYNTAX = re.compile(
    rf"""(?:\(\?[ism]+\))?
    (?: [^\\\[({{] | {ESCAPE} | \\[bBA] | \{{[0-9]{{1,9}}(?:,[0-9]{{0,9}})?}}
      | \[\^?+(?:[^\\\[\]&]|{ESCAPE})++] | \((?!\?) | \(\?(?:[:>]|<?[=!])
    )*+""",
    re.VERBOSE,
)
# Matches a quoted literal, a property class, or any other escape (consumed but left unchanged).
JAVA_ESCAPES = re.compile(r"\\Q(.+?)(?:\\E|\Z)|(\\[pP]\{\w+})|\\.", re.DOTALL)
ANYTHING = frozenset({""})

Clause = frozenset[str]


class _MatchConstraints(NamedTuple):
    """The `strings` a subpattern can match, if few enough to list, and other required `clauses`."""

    strings: Clause | None
    clauses: tuple[Clause, ...] = ()

    def all_clauses(self) -> tuple[Clause, ...]:
        return tuple(
            clause
            for clause in (*self.clauses, self.strings)
            if clause and "" not in clause
        )


def extract_required_grams(pattern: str) -> list[list[str]]:
    """Return clauses of substrings. A matching text contains at least one substring from each.

    The result is never empty. If no constraints can be derived, it is `[[""]]`.
    """
    normalized, clauses = JAVA_ESCAPES.sub(_normalize_escape, pattern), ()
    if r"\Q\E" not in pattern and SHARED_SYNTAX.fullmatch(normalized):
        try:
            with warnings.catch_warnings(action="ignore"):
                parsed = _parser.parse(normalized)
            clauses = _analyze_sequence(
                parsed, bool(parsed.state.flags & re.IGNORECASE)
            ).all_clauses()
        except (re.error, RecursionError):
            pass
    return [sorted(clause) for clause in dict.fromkeys(clauses or [ANYTHING])]


def _normalize_escape(escape: re.Match) -> str:
    return re.escape(escape[1]) if escape[1] else r"\w" if escape[2] else escape[0]


def _analyze_sequence(nodes: Iterable[tuple], ignore_case: bool) -> _MatchConstraints:
    """Concatenate adjacent nodes into longer n-grams, up to `MAX_CHOICES` and `MAX_GRAM`."""
    current_grams = ANYTHING
    clauses = []
    is_enumerable = True
    for operator, argument in nodes:
        strings, node_clauses = _part(operator.name, argument, ignore_case)
        clauses += node_clauses
        extended_grams = frozenset(map("".join, product(current_grams, strings or ())))
        if (
            0 < len(extended_grams) <= MAX_CHOICES
            and max(map(len, extended_grams)) <= MAX_GRAM
        ):
            current_grams = extended_grams
        else:
            clauses.append(current_grams)
            current_grams = strings or ANYTHING
            is_enumerable = False
    return (
        _MatchConstraints(current_grams, tuple(clauses))
        if is_enumerable
        else _MatchConstraints(None, (*clauses, current_grams))
    )


def _part(operator: str, argument, ignore_case: bool) -> _MatchConstraints:
    match operator:
        case "LITERAL":
            return _analyze_char_class([argument], ignore_case)
        case "IN" if all(kind.name in ("LITERAL", "RANGE") for kind, _ in argument):
            ranges = [
                (value, value) if kind.name == "LITERAL" else value
                for kind, value in argument
            ]
            code_points = [
                code
                for lo, hi in ranges
                for code in range(lo, hi + 1)[: MAX_CHOICES + 1]
            ]
            return _analyze_char_class(code_points, ignore_case)
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1], ignore_case)
        case "ATOMIC_GROUP":
            return _analyze_sequence(argument, ignore_case)
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch, ignore_case) for branch in argument[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, inner = *argument[:2], _analyze_sequence(
                argument[2], ignore_case
            )
            if min_repeats:
                return _MatchConstraints(None, inner.all_clauses())
            return _MatchConstraints(
                inner.strings | ANYTHING if inner.strings and max_repeats <= 1 else None
            )
        case "ASSERT":
            return _MatchConstraints(
                ANYTHING, _analyze_sequence(argument[1], ignore_case).all_clauses()
            )
        case "AT" | "ASSERT_NOT":
            return _MatchConstraints(ANYTHING)
    return _MatchConstraints(None)


def _analyze_char_class(code_points: list[int], ignore_case: bool) -> _MatchConstraints:
    """Return a character class's constraints. As in Java, `ignore_case` applies only to ASCII."""
    characters = frozenset(map(chr, code_points))
    if ignore_case:
        characters |= {char.swapcase() for char in characters if char.isascii()}
    printable = all(char.isprintable() or char.isascii() for char in characters)
    return _MatchConstraints(
        characters if printable and len(characters) <= MAX_CHOICES else None
    )


def _analyze_alternation(branches: list[_MatchConstraints]) -> _MatchConstraints:
    """Union the branches' strings if all are known, otherwise each one's most selective clause."""
    if all(branch.strings for branch in branches):
        return _MatchConstraints(
            frozenset().union(*(branch.strings for branch in branches))
        )
    best_clauses = [
        max(
            branch.all_clauses(),
            key=lambda clause: min(map(len, clause)),
            default=ANYTHING,
        )
        for branch in branches
    ]
    return _MatchConstraints(None, (frozenset().union(*best_clauses),))
