"""Parse a boolean search condition such as ``(python OR datos) NOT title:mark*``.

The result is a flattened parse tree of plain rows that Spark evaluates. Each node represents a set of
courses: an operand or a parenthesized group. A group is a union of *clauses*, and a clause matches the
courses that are in all of its required sets and in none of its excluded sets.
"""

from __future__ import annotations

import re
from collections.abc import Collection

_WORD_CHAR = r"(?:[0-9A-Za-z_]|[^\x00-\x7f\s])"
_OPERATOR = rf"(?:AND|OR|NOT)(?!{_WORD_CHAR})"
_TEXT = rf"""(?:"(?:[^"]|"")*+"|(?!{_OPERATOR}){_WORD_CHAR}++)"""
_PHRASE_PART = rf"{_TEXT}(?:\s*\*)?"
_PHRASE = rf"{_PHRASE_PART}(?:\s*\+\s*{_PHRASE_PART})*+"
_MAX_NEAR_DISTANCE = 2**31 - 1

# The root node has depth 0. Every other node belongs to a ``clause`` of its ``parent``, an index into ``sets``.
CONDITION_TYPE = """struct<
    sets: array<struct<
        depth: int, parent: int, clause: int, is_wanted: boolean, n_wanted: int,
        phrases: array<array<string>>, fields: array<string>, initial: boolean, max_gap: int>>,
    problem: string
>"""


def _compile_token_pattern(
    field_filter: str, phrase: str, open_paren: str
) -> re.Pattern:
    return re.compile(
        rf"""(?P<sign>[()]|{_OPERATOR})
        | (?:(?P<names>{field_filter})\s*:\s*)?
          (?: (?P<opening>{open_paren})
            | NEAR\s*\((?P<group>(?:\s*{phrase})++)\s*(?:,\s*(?P<gap>[0-9]+)\s*)?\)
            | (?P<initial>\^\s*)?(?P<phrase>{phrase}) )
        | (?P<stray>\S)""",
        re.VERBOSE,
    )


_BASIC_TOKEN_PATTERN = _compile_token_pattern(f"{_WORD_CHAR}++", _PHRASE_PART, "(?!)")
_EXTENDED_TOKEN_PATTERN = _compile_token_pattern(
    rf"(?:-\s*)?(?:{_TEXT}|\{{(?:\s*{_TEXT})++\s*\}})", _PHRASE, r"\("
)


def parse_condition(
    text: str | None, fields: Collection[str], extended: bool = False
) -> dict:
    """Parse ``text`` into a ``CONDITION_TYPE`` value. For a malformed condition, only ``problem`` is set.

    The ``extended`` syntax also allows ``{title description}:x``, ``-title:x``, ``title:(x OR y)`` and ``x* + y``.
    """
    try:
        return {
            "sets": _parse_sets(
                text or "",
                frozenset(fields),
                _EXTENDED_TOKEN_PATTERN if extended else _BASIC_TOKEN_PATTERN,
            )
        }
    except ValueError as error:
        return {"problem": str(error)}


class _Group:
    """Parser state for an open group. Each clause holds lists of node indices: the required ones, then one per NOT."""

    def __init__(self, fields: frozenset[str]):
        self.fields, self.clauses = fields, []
        self.go_on("OR")

    def go_on(self, operator: str) -> None:
        if operator == "OR":
            self.clauses.append([[]])
        elif operator == "NOT":
            self.clauses[-1].append([])
        self.run = self.clauses[-1][-1 if operator == "NOT" else 0]


def _parse_sets(
    text: str, fields: frozenset[str], token_pattern: re.Pattern
) -> list[dict]:
    nodes = []
    group_stack = [_Group(fields)]
    prev_kind = "operator"
    for token in token_pattern.finditer(text):
        operator = token["sign"] or token["opening"]
        needs_left_operand = operator not in (None, "(")
        is_implicit_and = operator is None and prev_kind == "operand"
        is_invalid = token["stray"] or operator == ")" and len(group_stack) == 1
        if is_invalid or (
            needs_left_operand == (prev_kind == "operator") and not is_implicit_and
        ):
            raise ValueError(
                f"unexpected {token[0]!r} at character {token.start() + 1}"
            )
        active_fields = group_stack[-1].fields & _resolve_fields(token["names"], fields)
        if operator is None:
            group_stack[-1].run.append(len(nodes))
            nodes.append(_parse_operand(token, active_fields))
        elif operator == "(":
            group_stack.append(_Group(active_fields))
        elif operator == ")":
            group_index = _add_group(nodes, group_stack.pop().clauses)
            group_stack[-1].run.append(group_index)
        else:
            group_stack[-1].go_on(operator)
        prev_kind = {None: "operand", ")": "group"}.get(operator, "operator")
    if prev_kind == "operator" or len(group_stack) > 1:
        raise ValueError(
            "unmatched parenthesis"
            if len(group_stack) > 1
            else "a phrase is missing at the end"
        )
    _add_group(nodes, group_stack[0].clauses)
    for node in reversed(nodes):
        node["depth"] = nodes[node["parent"]]["depth"] + 1 if "parent" in node else 0
    return nodes


def _add_group(nodes: list[dict], clauses: list[list[list[int]]]) -> int:
    """Append a closed group to ``nodes`` and return its index. A single-node group collapses to that node."""
    if clauses == [[clauses[0][0][:1]]]:
        return clauses[0][0][0]
    clause_children = [
        (required, [_add_group(nodes, [[operands]]) for operands in negated])
        for required, *negated in clauses
    ]
    for clause_index, (required, excluded) in enumerate(clause_children):
        for i, child_index in enumerate(required + excluded):
            nodes[child_index].update(
                parent=len(nodes),
                clause=clause_index,
                is_wanted=i < len(required),
                n_wanted=len(required),
            )
    nodes.append({})
    return len(nodes) - 1


def _resolve_fields(field_filter: str | None, fields: frozenset[str]) -> frozenset[str]:
    if field_filter is None:
        return fields
    listed_fields = frozenset(
        name.removeprefix('"').removesuffix('"').lower()
        for name in re.findall(_TEXT, field_filter)
    )
    if not listed_fields <= fields:
        raise ValueError(f"no indexed field is named {min(listed_fields - fields)!r}")
    return fields - listed_fields if field_filter.startswith("-") else listed_fields


def _parse_operand(token: re.Match, fields: frozenset[str]) -> dict:
    return {
        "phrases": [
            re.findall(_PHRASE_PART, phrase)
            for phrase in re.findall(_PHRASE, token["group"] or token["phrase"])
        ],
        "fields": sorted(fields),
        "initial": bool(token["initial"]),
        "max_gap": token["gap"] and min(int(token["gap"]), _MAX_NEAR_DISTANCE),
    }
