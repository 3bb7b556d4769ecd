"""Convert a regular expression to a Boolean query over the trigrams any match must contain (based on Cox, 2012)."""

from __future__ import annotations

import re
from collections.abc import Iterable
from re import _constants as opcodes
from re import _parser as regex_syntax
from typing import NamedTuple

_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
_UNROLLED_REPEATS = 3
_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT)
_UNKNOWN_NODE = (opcodes.ANY, None)


class Query(NamedTuple):
    """An AND (if `needs_all`) or OR of terms. Each term is a subquery or a trigram of ASCII-lowercased UTF-8 bytes."""

    needs_all: bool
    terms: tuple[Query | bytes, ...]


MATCH_ALL = Query(True, ())


class _PatternInfo(NamedTuple):
    """The set of strings a subpattern can match, if it is small; otherwise a query that all its matches satisfy."""

    strings: frozenset[bytes] | None
    query: Query = MATCH_ALL

    def as_query(self) -> Query:
        return (
            self.query
            if self.strings is None
            else _build_any_string_query(self.strings)
        )


def build_trigram_query(pattern: str) -> Query:
    """Build a query satisfied by every text that contains a match for `pattern`, compiled with `re.ASCII`.

    Returns `MATCH_ALL` if no trigram is required.
    """
    return _analyze_sequence(regex_syntax.parse(pattern, re.ASCII)).as_query()


def _combine_terms(needs_all: bool, terms: Iterable[Query | bytes]) -> Query:
    flattened = {}
    for term in terms:
        can_flatten = isinstance(term, Query) and (
            term.needs_all == needs_all or len(term.terms) == 1
        )
        flattened |= dict.fromkeys(term.terms if can_flatten else [term])
    return MATCH_ALL if MATCH_ALL in flattened else Query(needs_all, tuple(flattened))


def _build_any_string_query(strings: Iterable[bytes]) -> Query:
    minimal_strings = [
        s
        for s in sorted(strings)
        if not any(other in s and other != s for other in strings)
    ]
    trigram_lists = (
        [string[start : start + 3] for start in range(len(string) - 2)]
        for string in minimal_strings
    )
    return _combine_terms(
        False, (_combine_terms(True, trigrams) for trigrams in trigram_lists)
    )


def _flatten_nodes(nodes: Iterable[tuple]) -> Iterable[tuple]:
    """Yield the nodes with groups inlined and the first required iterations of each repeat unrolled."""
    for opcode, argument in nodes:
        if opcode is opcodes.SUBPATTERN and not argument[1] & re.UNICODE:
            yield from _flatten_nodes(argument[3])
        elif opcode is opcodes.ATOMIC_GROUP:
            yield from _flatten_nodes(argument)
        elif opcode in _REPEAT_OPCODES and argument[0] > 0:
            min_repeats, max_repeats, body = argument
            num_unrolled = min(min_repeats, _UNROLLED_REPEATS)
            yield from list(_flatten_nodes(body)) * num_unrolled + [_UNKNOWN_NODE] * (
                max_repeats > num_unrolled
            )
        else:
            yield opcode, argument


def _analyze_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    """Extend the set of possible strings node by node, converting it to a query condition when it grows too large."""
    strings, conditions = {b""}, []
    for node in _flatten_nodes(nodes):
        node_info = _analyze_node(*node)
        if node_info.strings is None:
            conditions += [_build_any_string_query(strings), node_info.query]
            strings = {b""}
            continue
        if len(strings) * len(node_info.strings) > _MAX_EXACT_STRINGS:
            conditions.append(_build_any_string_query(strings))
            suffixes = {string[-2:] for string in strings}
            strings = (
                suffixes
                if len(suffixes) * len(node_info.strings) <= _MAX_EXACT_STRINGS
                else {b""}
            )
        strings = {
            prefix + suffix for prefix in strings for suffix in node_info.strings
        }
    if conditions:
        return _PatternInfo(
            None, _combine_terms(True, [*conditions, _build_any_string_query(strings)])
        )
    return _PatternInfo(frozenset(strings))


def _analyze_node(opcode: object, argument: object) -> _PatternInfo:
    if opcode is opcodes.LITERAL:
        return _PatternInfo(
            frozenset([chr(argument).encode(errors="surrogatepass").lower()])
        )
    if opcode is opcodes.RANGE and argument[1] - argument[0] < _MAX_CHAR_CLASS_SIZE:
        return _analyze_alternation(
            [
                _analyze_node(opcodes.LITERAL, code)
                for code in range(argument[0], argument[1] + 1)
            ]
        )
    if opcode is opcodes.IN:
        return _analyze_alternation([_analyze_node(*member) for member in argument])
    if opcode is opcodes.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if opcode in _REPEAT_OPCODES and argument[1] == 1:
        return _analyze_alternation(
            [_analyze_sequence([]), _analyze_sequence(argument[2])]
        )
    return (
        _analyze_sequence([]) if opcode in _ZERO_WIDTH_OPCODES else _PatternInfo(None)
    )


def _analyze_alternation(branches: list[_PatternInfo]) -> _PatternInfo:
    if all(branch.strings is not None for branch in branches):
        strings = frozenset().union(*(branch.strings for branch in branches))
        if len(strings) <= _MAX_EXACT_STRINGS:
            return _PatternInfo(strings)
    return _PatternInfo(
        None, _combine_terms(False, (branch.as_query() for branch in branches))
    )
