"""Pure-Python reference for conversation repair, using dynamic programming to keep the best edit script per last role."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise
from operator import add

WELL_FORMED = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")


def sort_turns(rows: list[tuple]) -> list[tuple]:
    normalized = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(
        normalized, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def detect_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = (
            "duplicate"
            if (role, text) in seen
            else None if last_char in ".!?" else "truncated"
        )
        faults.append(fault if last_char else "blank")
        seen.add((role, text))
    return faults


def choices(role: str, text: str, fault: str | None) -> list[tuple]:
    """Return the cost, audit code and repaired turns of each possible edit to one row."""
    penalty = 5 * (fault == "truncated")
    role_edits = [(1, "R", "user"), (1, "R", "assistant"), (0, "K", role)]
    keep_options = [
        (cost + penalty, edit, ((new_role, text),))
        for cost, edit, new_role in role_edits
        if fault in (None, "truncated")
    ]
    return [(2, "D", ()), *keep_options]


INSERTIONS = [(0, "", ()), (5, "I", (("user", ""),)), (5, "I", (("assistant", ""),))]


def get_role_initials(turns: tuple) -> str:
    return "".join(role[:1] or "?" for role, _ in turns)


def extend_edit_scripts(scripts: list[tuple], options: list[tuple]) -> list[tuple]:
    extended = (
        tuple(map(add, script, option)) for script in scripts for option in options
    )
    return [
        script for script in extended if BEGUN.fullmatch(get_role_initials(script[2]))
    ]


def find_min_cost_edit_script(
    rows: list[tuple], prune: bool = True
) -> tuple[int, str, tuple]:
    """Return the minimum-cost edit script. With ``prune=False``, the search is exhaustive."""
    scripts = [(0, "", ())]
    for (_, role, text), fault in zip(rows, detect_faults(rows), strict=True):
        scripts = list(
            set(
                extend_edit_scripts(
                    extend_edit_scripts(
                        extend_edit_scripts(scripts, INSERTIONS), INSERTIONS
                    ),
                    choices(role, text, fault),
                )
            )
        )
        if prune:
            scripts = list(
                {
                    get_role_initials(script[2][-1:]): script
                    for script in sorted(scripts, reverse=True)
                }.values()
            )
    final_scripts = extend_edit_scripts(
        extend_edit_scripts(scripts, INSERTIONS), INSERTIONS
    )
    return min(
        script
        for script in final_scripts
        if WELL_FORMED.fullmatch(get_role_initials(script[2]))
    )


def build_expected_report(rows: list[tuple]) -> tuple:
    """Return the expected metrics, audit string and digest for ``(turn, role, text)`` rows."""
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = detect_faults(rows)
    illegal_transitions = sum(
        previous[1][:1] + current[1][:1] not in ("su", "ua", "au")
        for previous, current in pairwise(rows)
    )
    cost, audit, turns = find_min_cost_edit_script(rows)
    digest = sha256(
        "\n".join(f"{role}:{text}" for role, text in turns).encode()
    ).hexdigest()
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    return (
        gaps,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        digest,
    )
