"""Parse variable assignments from source code and configuration text.

A single lexer handles syntax common to most languages: ``name = value`` with an optional type,
``name: value``, ``"name": value``, ``name := value``, ``name => value``, ``name += value``,
``map["name"] = value`` and ``<name>value</name>``. A value is a literal, a reference to an earlier
assignment, or a ``+`` concatenation of these. Strings may interpolate ``$name``, ``${name}`` or
``{name}``, be triple-quoted, and span multiple lines. Assignments may be surrounded by arbitrary
text, and parsing time is linear in the input length.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_TARGET = re.compile(
    r"""
    <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<content>[^<>\n]++)(?=</(?P=tag)>)
    | (?<![\w.-]) -{0,2} (?P<name>[A-Za-z_][\w.-]*+) ["']?\]? [ \t]*+
      (?: :[ \t]*+ [A-Za-z&][\w.\[\]]*+ [ \t]++ (?==) )?
      (?P<operator> := | => | \+= | =(?!=) | :(?![:/]) ) [ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    r"""
    [bfru]{0,2} (?P<quote> "{3} | '{3} | ["'`] )
      (?P<string> (?: \\[\s\S] | (?!(?P=quote))[^\\] )*+ ) (?P=quote)
    | \$\{?(?P<variable>[A-Za-z_]\w*+)\}?
    | (?P<bare> [^\s"'`,;:&=(){}\[\]<>]++ =*+ ) (?![(\[])
    """,
    re.VERBOSE | re.ASCII,
)
_CONCAT_OPERATOR = re.compile(r"[ \t]*+[+.][ \t]*+(?=[\"'`$])|[ \t]*+\+[ \t]*+")
_STATEMENT_END = re.compile(r"[ \t]*+(?:[\r\n;,&#)}\]\"']|//|--|\Z)")
_INTERPOLATION = re.compile(r"\$?\{([A-Za-z_][\w.]*+)\}|\$([A-Za-z_]\w*+)", re.ASCII)

Span = tuple[int, int]


@dataclass(eq=False)
class Assignment:
    """An assigned name, the spans of its ``literals`` and the earlier ``sources`` it references.

    ``size`` and ``alphabet`` are the value's length and character set after constant folding. The
    value itself is never materialized, since repeated doubling would make it exponentially long.
    """

    name: str
    literals: list[Span] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    size: int = 0
    alphabet: set[str] = field(default_factory=set)
    quoted: bool = False

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.literals.append((start, end))
            self.size += end - start
            self.alphabet.update(text[start:end])

    def add_source(self, source: "Assignment") -> None:
        self.sources.append(source)
        self.size = min(self.size + source.size, 2**62)
        self.alphabet |= source.alphabet
        self.quoted |= source.quoted


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield constant assignments in order, resolving each reference to its latest binding."""
    bindings: dict[str, Assignment] = {}
    value_end = multiline_end = 0
    for target in _TARGET.finditer(text):
        assignment = Assignment(target["tag"] or target["name"])
        if target["operator"] == "+=" and assignment.name in bindings:
            assignment.add_source(bindings[assignment.name])
        if target["tag"]:
            assignment.add_literal(text, *target.span("content"))
        elif target.end() < value_end:
            # Parse only one term when nested in another value, such as a connection string.
            _parse_term(text, target.end(), bindings, assignment)
        else:
            value_end = _parse_term(text, target.end(), bindings, assignment)
            while concat_match := _CONCAT_OPERATOR.match(text, value_end):
                value_end = _parse_term(text, concat_match.end(), bindings, assignment)
            # A multiline value may be a script, so fully parse assignments after its first line.
            if (
                target.end() >= multiline_end
                and (newline_pos := text.find("\n", target.end(), value_end)) >= 0
            ):
                value_end, multiline_end = newline_pos, value_end
        if assignment.size:
            bindings[assignment.name] = assignment
            yield assignment
        else:
            bindings.pop(assignment.name, None)


def _parse_term(
    text: str, pos: int, bindings: dict[str, Assignment], assignment: Assignment
) -> int:
    """Add the term at ``pos``, if any, to ``assignment`` and return its end offset."""
    term = _TERM.match(text, pos)
    if not term or _is_stray_quote(text, term):
        return pos
    if source := bindings.get(term["variable"] or term["bare"]):
        assignment.add_source(source)
    elif term["quote"]:
        _parse_string(text, term.span("string"), bindings, assignment)
    elif term["bare"] and _STATEMENT_END.match(text, term.end()):
        assignment.add_literal(text, *term.span("bare"))
    return term.end()


def _is_stray_quote(text: str, term: re.Match) -> bool:
    """Check whether a single or double quote only closes mid-statement on a later line."""
    if term["quote"] not in ('"', "'") or "\n" not in term["string"]:
        return False
    return not (
        _STATEMENT_END.match(text, term.end())
        or _CONCAT_OPERATOR.match(text, term.end())
    )


def _parse_string(
    text: str, span: Span, bindings: dict[str, Assignment], assignment: Assignment
) -> None:
    assignment.quoted = True
    start, end = span
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        if source := bindings.get(placeholder[1] or placeholder[2]):
            assignment.add_literal(text, start, placeholder.start())
            assignment.add_source(source)
            start = placeholder.end()
    assignment.add_literal(text, start, end)
