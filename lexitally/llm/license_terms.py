"""License restriction scores and SPDX license expression evaluation."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Restriction score for each license category; higher scores restrict reuse more.
PUBLIC_DOMAIN = 0.1
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED_USE = 0.8
RESERVED = 1.0

# Maps lowercase SPDX license families and notice labels to restriction scores.
RESTRICTIONS = {
    "0bsd": PUBLIC_DOMAIN,
    "cc0": PUBLIC_DOMAIN,
    "public-domain": PUBLIC_DOMAIN,
    "unlicense": PUBLIC_DOMAIN,
    "apache": PERMISSIVE,
    "bsd": PERMISSIVE,
    "bsl": PERMISSIVE,
    "cc-by": PERMISSIVE,
    "isc": PERMISSIVE,
    "mit": PERMISSIVE,
    "zlib": PERMISSIVE,
    "cddl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "lgpl": WEAK_COPYLEFT,
    "mpl": WEAK_COPYLEFT,
    "agpl": COPYLEFT,
    "cc-by-sa": COPYLEFT,
    "eupl": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "odbl": COPYLEFT,
    "busl": LIMITED_USE,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
    "reserved": RESERVED,
}

_PRECEDENCE = {"(": 0, "or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)", re.IGNORECASE)


class LicenseTerms(NamedTuple):
    """An expression's `restriction` score, `licenses` and tokens (`words`), including operators."""

    restriction: float
    licenses: list[str]
    words: list[str]


def get_restriction(identifier: str) -> float:
    """Return the restriction score of a lowercase identifier's longest known family prefix."""
    parts = identifier.rstrip("+").split("-", 3)
    families = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (RESTRICTIONS[name] for name in families if name in RESTRICTIONS), UNKNOWN
    )


def evaluate_spdx_expression(text: bytes, start: int = 0) -> LicenseTerms | None:
    """Evaluate the SPDX expression at offset `start`, returning None if it is malformed.

    OR takes the less restrictive operand, AND takes the more restrictive, and WITH adds an
    exception that downgrades copyleft to weak copyleft. Parsing stops at the end of the line or
    before the first token that cannot continue the expression.
    """
    postfix = _to_postfix(_tokenize(text, start))
    if postfix is None:
        return None
    licenses, operand_stack = [], []
    for prev_token, token in zip([None, *postfix], postfix):
        if token not in _PRECEDENCE:
            licenses.append(token)
            operand_stack.append(get_restriction(token))
            continue
        right = operand_stack.pop()
        left = operand_stack.pop()
        if token != "with":
            operand_stack.append(
                min(left, right) if token == "or" else max(left, right)
            )
        elif prev_token in _PRECEDENCE:
            return None
        else:
            licenses.pop()
            operand_stack.append(WEAK_COPYLEFT if left == COPYLEFT else left)
    return LicenseTerms(operand_stack[0], licenses, postfix)


def _tokenize(text: bytes, start: int) -> Iterator[str]:
    while match := _TOKEN.match(text, start):
        yield match[1].decode().lower()
        start = match.end()


def _to_postfix(tokens: Iterator[str]) -> list[str] | None:
    """Convert infix tokens to postfix using Dijkstra's shunting-yard algorithm.

    Return None if an operand or closing parenthesis is missing.
    """
    output = []
    operator_stack = []
    depth = 0
    expect_operand = True
    for token in tokens:
        if expect_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expect_operand = False
        elif not expect_operand and _PRECEDENCE.get(token):
            while (
                operator_stack and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    return None if expect_operand or depth else output + operator_stack[::-1]
