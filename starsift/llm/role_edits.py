"""Minimum-cost edits that make conversation roles alternate, computed in linear space with Hirschberg's algorithm.

A well-formed conversation is either empty or an optional system turn followed by user/assistant pairs. A four-state
automaton accepts exactly these. Each turn is a step with a set of state transitions, and a repair is a path through
all steps. Its audit string lists the edits by initial: Keep, Rerole, Delete and Insert.

Cost ties go to the lexicographically smallest audit string. No transition's edits are a prefix of another's, so ties
can be resolved step by step. Keeping transitions and paths in audit order is therefore enough, and no audit strings
need to be stored while comparing costs.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from starsift.plans.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# A turn is encoded as its role's initial ("o" for other roles), uppercased if truncated, or as FORCED_DELETE.
ROLE_CODES = "suao"
FORCED_DELETE = "x"
# Sentinel that follows the last turn and transitions from every state back to START.
END = "$"

_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}


class EditCosts(NamedTuple):
    """The cost of each edit (at least 1) and the penalty for a truncated turn that is not deleted. Keep costs 0."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Edit(NamedTuple):
    """A single edit: its one-letter code, the role it assigns (if any) and its cost."""

    edit: str
    new_role: str | None
    cost: int


class Transition(NamedTuple):
    """A transition to state ``target`` that outputs ``turns`` turns. ``edits`` is empty if it spans multiple steps."""

    target: int
    cost: int
    turns: int
    edits: tuple[Edit, ...] = ()


# For each source state, the cheapest transition to every reachable state, in audit order.
Step = Sequence[Sequence[Transition]]


def build_steps_by_code(costs: EditCosts) -> dict[str, Step]:
    """Build a lookup from each turn code, and ``END``, to its step."""
    if min(costs.rerole, costs.delete, costs.insert) < 1 or costs.truncated < 0:
        raise ValueError(
            f"edits must cost at least 1, and truncation at least 0, got {costs}"
        )

    def get_best_transitions(state: int, code: str) -> list[Transition]:
        return _best(
            sorted(
                _iter_transitions(state, code, costs),
                key=lambda transition: [edit.edit for edit in transition.edits],
            )
        )

    codes = ROLE_CODES + ROLE_CODES.upper() + FORCED_DELETE + END
    return {
        code: [get_best_transitions(state, code) for state in STATES] for code in codes
    }


def find_min_cost_path(
    steps: Sequence[Step], start: int, end: int
) -> Iterator[Transition]:
    """Yield the minimum-cost path from ``start`` to ``end``, one transition per step.

    A forward and a backward pass determine the optimal state at the midpoint. Each half is then solved recursively,
    so only a few four-element cost vectors are in memory at a time.
    """
    if len(steps) == 1:
        yield next(
            transition for transition in steps[0][start] if transition.target == end
        )
        return
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    costs_to_end = _backward_pass(right, end)
    mid_state = min(
        _forward_pass(left, start),
        key=lambda path: path.cost + costs_to_end[path.target],
    ).target
    yield from find_min_cost_path(left, start, mid_state)
    yield from find_min_cost_path(right, mid_state, end)


def as_one_step(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into a single step holding the minimum-cost path between each pair of states."""
    return [_forward_pass(steps, state) for state in STATES]


def _forward_pass(steps: Sequence[Step], start: int) -> list[Transition]:
    paths = [Transition(start, 0, 0)]
    for step in steps:
        paths = _best(
            Transition(
                transition.target,
                path.cost + transition.cost,
                path.turns + transition.turns,
            )
            for path in paths
            for transition in step[path.target]
        )
    return paths


def _backward_pass(steps: Sequence[Step], end: int) -> list[float]:
    costs_to_end = [0 if state == end else math.inf for state in STATES]
    for step in reversed(steps):
        costs_to_end = [
            min(
                transition.cost + costs_to_end[transition.target]
                for transition in transitions
            )
            for transitions in step
        ]
    return costs_to_end


def _best(sorted_transitions: Iterable[Transition]) -> list[Transition]:
    """Return the first minimum-cost transition to each state. The input must be in audit order, which is preserved."""
    best_by_target = {}
    for transition in sorted_transitions:
        if (
            transition.target not in best_by_target
            or transition.cost < best_by_target[transition.target].cost
        ):
            best_by_target.pop(transition.target, None)
            best_by_target[transition.target] = transition
    return list(best_by_target.values())


def _iter_transitions(state: int, code: str, costs: EditCosts) -> Iterator[Transition]:
    """Yield candidate transitions: up to two insertions (a third would revisit a state), then the turn's own edit."""

    def append_edit(path: Transition, target: int, edit: Edit) -> Transition:
        return Transition(
            target,
            path.cost + edit.cost,
            path.turns + (edit.edit != "D"),
            (*path.edits, edit),
        )

    path, truncation_penalty = Transition(state, 0, 0), costs.truncated * code.isupper()
    for _ in range(3):
        expected_role = "assistant" if path.target == AFTER_USER else "user"
        next_state = _TRANSITIONS[path.target, expected_role[0]]
        if code != END:
            yield append_edit(path, path.target, Edit("D", None, costs.delete))
        elif path.target in (START, AFTER_ASSISTANT):
            yield path._replace(target=START)
        if code.lower() in ROLE_CODES:
            yield append_edit(
                path,
                next_state,
                Edit("R", expected_role, costs.rerole + truncation_penalty),
            )
        if (path.target, code.lower()) in _TRANSITIONS:
            yield append_edit(
                path,
                _TRANSITIONS[path.target, code.lower()],
                Edit("K", None, truncation_penalty),
            )
        path = append_edit(path, next_state, Edit("I", expected_role, costs.insert))
