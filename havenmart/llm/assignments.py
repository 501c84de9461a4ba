"""A language-agnostic lexer for assignments in source code and configuration files.

It recognises syntax common to most languages: ``name = value``, ``:=``, ``=>``, ``"name": value``,
typed declarations, subscripts, command-line flags and XML elements on the left-hand side; quoted
and bare literals, identifiers, interpolation, concatenation and environment variable defaults on
the right-hand side. It runs in time linear in the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

_ASSIGNMENT_TARGET = re.compile(
    r"""
    (?: (?<![\w.$@-]) [$@]? (?P<name> [A-Za-z_][\w.-]*+ ) ["']? \]? [ \t]*+
        (?: : [ \t]*+ [A-Za-z_&][\w.\[\]<>|]*+ [ \t]++ = | := | => | = | :(?![:/]) ) (?!=)
      | (?<![\w-]) -- (?P<flag> [A-Za-z][\w-]*+ ) [= ] (?!--)
      | < (?P<element> [A-Za-z_][\w.-]*+ ) >
    ) [ \t]*+ (?: \( \s*+ (?=["']) )?
    """,
    re.VERBOSE | re.ASCII,
)
_IDENTIFIER = re.compile(r"""[$@]?([A-Za-z_][\w.]*+)(?![^\s+,;)}\]])""", re.ASCII)
# Environment lookups are skipped up to their default value, or entirely if they have none.
_LOOKUP_CALL = re.compile(
    r"""[\w.]*+(?:(?<=env)|(?<=\.get))\(["']\w++["'](?:,[ \t]*+|(?P<end>\)))"""
)
_LITERAL = re.compile(
    r"""
      [rbuf]{0,2} (?P<fence> \"\"\" | ''' ) (?P<long> (?s:.*?) ) (?P=fence)
    | [rbuf]{0,2} (?P<quote> ["'`] ) (?P<quoted> (?: \\. | (?!(?P=quote)) [^\\\n] )*+ ) (?P=quote)
    | (?P<bare> (?: \$\{[\w.]++\} | \?(?!\w++=) | [^\s"'`,;&?<>()\[\]{}] )++ ) (?P<call> [(\[] )?
    """,
    re.VERBOSE,
)
_BINARY_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\.\.?|\|\||\?\?|or\b)\s*+|[ \t]++(?=["'])"""
)
_INTERPOLATION = re.compile(r"(?:\$\{?|\{|%\()([A-Za-z_][\w.]*+)", re.ASCII)
# Cap value lengths, since repeated self-concatenation would overflow an integer column.
_MAX_LENGTH = 1 << 30


@dataclass
class Assignment:
    """An assignment to ``name``.

    ``literals`` holds the (start, end, quoted) spans in its value, and ``sources`` the indices of
    the earlier assignments it references.
    """

    name: str
    length: int = 0
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)


def lex_assignments(text: str) -> list[Assignment]:
    """Return a text's assignments in order. Identifiers resolve to their most recent assignment."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    position = 0
    while target := _ASSIGNMENT_TARGET.search(text, position):
        assignment = Assignment(target[target.lastgroup])
        position = _lex_value(text, target.end(), symbol_table, assignment)
        literal_length = sum(end - start for start, end, _ in assignment.literals)
        assignment.length = min(
            literal_length + sum(assignments[i].length for i in assignment.sources),
            _MAX_LENGTH,
        )
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
    return assignments


def _lex_value(
    text: str, position: int, symbol_table: dict[str, int], assignment: Assignment
) -> int:
    """Add the operands at ``position`` to ``assignment`` and return where to resume scanning."""
    while True:
        lookup = _LOOKUP_CALL.match(text, position)
        position = lookup.end() if lookup else position
        if (identifier := _IDENTIFIER.match(text, position)) and identifier[
            1
        ] in symbol_table:
            assignment.sources.append(symbol_table[identifier[1]])
            position = identifier.end()
        elif literal := _LITERAL.match(text, position):
            position = literal.end()
            if literal["call"]:
                return position
            kind = (
                "long" if literal["fence"] else "quoted" if literal["quote"] else "bare"
            )
            assignment.literals.append((*literal.span(kind), kind != "bare"))
            interpolated_names = _INTERPOLATION.findall(literal[kind])
            assignment.sources += [
                symbol_table[name]
                for name in interpolated_names
                if name in symbol_table
            ]
        elif not lookup:
            return position
        if operator := _BINARY_OPERATOR.match(text, position):
            position = operator.end()
        elif len(assignment.literals) == 1 and assignment.literals[0][2]:
            # Rescan a single quoted literal: it may contain assignments, e.g. a connection string.
            return assignment.literals[0][0]
        else:
            return position


def find_sensitive_literals(
    text: str, sensitivity: Callable[[str], float]
) -> Iterator[tuple]:
    """Pair each literal with the most sensitive name that its value flows to, if there is one.

    Yields (start, end, value, quoted, name, sensitivity, length of the name's full value). Values
    only flow forward, so a single reverse pass propagates every name back to its source literals.
    """
    assignments = lex_assignments(text)
    most_sensitive = [
        (sensitivity(item.name), item.length, item.name) for item in assignments
    ]
    for index in reversed(range(len(assignments))):
        for source in assignments[index].sources:
            most_sensitive[source] = max(most_sensitive[source], most_sensitive[index])
    for assignment, (score, length, name) in zip(assignments, most_sensitive):
        for start, end, quoted in assignment.literals if score else ():
            yield start, end, text[start:end], quoted, name, score, length
