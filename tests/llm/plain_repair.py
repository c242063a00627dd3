"""Reference implementation of conversation repair, using best-first search over edit sequences, to test the operator."""

import hashlib
import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"


def find_violations(rows):
    seen, violations = set(), []
    for _, role, text in rows:
        if not text.strip(WHITESPACE):
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.rstrip(WHITESPACE)[-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return violations


def find_min_cost_repair(rows, costs=(3, 4, 3, 3)):
    """Return the cost, audit string and repaired turns. The valid continuations of a prefix depend on its last role."""
    rerole_cost, delete_cost, insert_cost, truncated_cost = costs
    violations = find_violations(rows)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, position, role_codes, turns = heapq.heappop(queue)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, list(turns)
        visited.add((position, role_codes[-1:]))
        candidates = [
            (insert_cost, "I", 0, [(role, "")]) for role in ("user", "assistant")
        ]
        if position < len(rows):
            (_, role, text), penalty = rows[position], truncated_cost * (
                violations[position] == "truncated"
            )
            candidates.append((delete_cost, "D", 1, []))
            if violations[position] in (None, "truncated"):
                candidates.append((penalty, "K", 1, [(role, text)]))
                candidates += [
                    (rerole_cost + penalty, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, new_turns in candidates:
            next_role_codes = role_codes + "".join(
                role[:1] or "?" for role, _ in new_turns
            )
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    position + consumed,
                    next_role_codes,
                    (*turns, *new_turns),
                ),
            )


def sort_turns(rows):
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def summary(rows, costs=(3, 4, 3, 3)):
    """Summarise (turn, role, text) rows as (gaps, blank, duplicate, truncated, illegal, cost, audit, digest)."""
    rows = sort_turns(rows)
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        first[1][:1] + second[1][:1] not in ("su", "ua", "au")
        for first, second in pairwise(rows)
    )
    cost, audit, turns = find_min_cost_repair(rows, costs)
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return (
        gaps,
        *map(find_violations(rows).count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
        digest,
    )
