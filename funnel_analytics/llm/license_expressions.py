"""Reading SPDX license expressions such as `(MIT OR GPL-2.0 WITH Classpath-exception-2.0)`."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Restriction score per license family, from 0 (unrestricted) to 1 (no reuse granted).
FAMILY_RESTRICTION = {
    "0bsd": 0.0,
    "cc0": 0.0,
    "public-domain": 0.0,
    "unlicense": 0.0,
    "apache": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "mit": 0.1,
    "zlib": 0.1,
    "cc-by": 0.2,
    "epl": 0.4,
    "lgpl": 0.4,
    "mpl": 0.4,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    "all-rights-reserved": 1.0,
}
UNKNOWN_RESTRICTION = 0.8
# Identifiers containing these words are license exceptions, which waive some of a license's conditions.
_EXCEPTION_WORDS = frozenset({"exception", "note"})
_EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(rb"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """The licenses in an expression and the restriction score of its most permissive option."""

    licenses: frozenset[str]
    restriction: float


def get_restriction(license_id: str) -> float:
    """Return the restriction score of the longest family prefix matching a lowercase identifier."""
    parts = license_id.rstrip("+").split("-", 3)
    families = ("-".join(parts[:length]) for length in (3, 2, 1))
    scores = (
        FAMILY_RESTRICTION[family]
        for family in families
        if family in FAMILY_RESTRICTION
    )
    return next(scores, UNKNOWN_RESTRICTION)


def evaluate(text: bytes | memoryview, start: int = 0) -> LicenseTerms | None:
    """Evaluate the expression at offset `start` of lowercase text, or return None if it is malformed.

    `or` takes the more permissive operand and `and` the more restrictive one. `with` lowers the
    score only for a license exception; any other addition, such as a ban on selling, scores at least
    as high as an unknown license. Parsing stops at the end of the line or at the first token that
    cannot continue the expression.
    """
    try:
        postfix = list(_to_postfix(_tokens(text, start)))
    except ValueError:
        return None
    licenses: list[str] = []
    stack: list[float] = []
    for previous, token in zip(["", *postfix], postfix):
        if token not in _PRECEDENCE:
            licenses.append(token)
            stack.append(get_restriction(token))
        elif token != "with":
            stack.append((min if token == "or" else max)(stack.pop(), stack.pop()))
        elif previous in _PRECEDENCE:
            return None
        else:
            del licenses[-1], stack[-1]
            stack[-1] = _apply_with_clause(stack[-1], previous)
    return LicenseTerms(frozenset(licenses), stack[0])


def _apply_with_clause(restriction: float, addition: str) -> float:
    if _EXCEPTION_WORDS.isdisjoint(addition.split("-")):
        return max(restriction, UNKNOWN_RESTRICTION)
    return restriction * _EXCEPTION_FACTOR


def _tokens(text: bytes | memoryview, position: int) -> Iterator[str]:
    while match := _TOKEN_PATTERN.match(text, position):
        yield match[1].decode()
        position = match.end()


def _to_postfix(tokens: Iterator[str]) -> Iterator[str]:
    """Convert infix tokens to postfix with Dijkstra's shunting-yard algorithm.

    Uses an explicit stack instead of recursion, so nesting depth is unlimited.
    """
    operator_stack: list[str] = []
    depth, expects_operand = 0, True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            yield token
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("incomplete license expression")
    yield from reversed(operator_stack)
