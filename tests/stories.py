"""Label history scenarios with manually computed expected intervals.

Each entry holds the events, the lenient intervals, the reconstruction status and the strict intervals.
An interval is written ``label from-to``, in days, with ``to`` omitted for open intervals. It is
followed by the label's creation day (lenient) or the lifecycle number (strict).
"""

from labeltrail.vocabulary import (
    AMBIGUOUS_PARALLEL_UPDATE,
    INCOMPLETE_HISTORY,
    LEFT_CENSORED,
    PARALLEL_NO_UPDATE,
    SINGLE_ACTIVE_LABEL,
)
from tests.builders import make_history

SCENARIOS = {
    "still active": ("I A@1", "A 1- 1", SINGLE_ACTIVE_LABEL, "A 1- 1"),
    "changed then removed": (
        "I A@1, U B@2, D B@3",
        "A 1-2 1, B 2-3 1",
        SINGLE_ACTIVE_LABEL,
        "A 1-2 1, B 2-3 1",
    ),
    "update that changes nothing": (
        "I A@1, U A@2",
        "A 1- 1",
        SINGLE_ACTIVE_LABEL,
        "A 1- 1",
    ),
    "labelled again": (
        "I A@1, D A@2, I A@3",
        "A 1-2 1, A 3- 3",
        SINGLE_ACTIVE_LABEL,
        "A 1-2 1, A 3- 2",
    ),
    "two values at once": (
        "I A@1, I B@2, D A@3",
        "A 1-3 1, B 2- 2",
        PARALLEL_NO_UPDATE,
        "A 1-3 1, B 2- 2",
    ),
    "one value twice": (
        "I A@1, I A@2, D A@3",
        "A 1-3 1, A 2- 2",
        PARALLEL_NO_UPDATE,
        "A 1-3 1, A 2- 2",
    ),
    "update among several": (
        "I A@1, I B@2, U C@3",
        "A 1- 1, B 2-3 2, C 3- 2",
        AMBIGUOUS_PARALLEL_UPDATE,
        "",
    ),
    "update before the overlap": (
        "I A@1, U B@2, I C@3",
        "A 1-2 1, B 2- 1, C 3- 3",
        AMBIGUOUS_PARALLEL_UPDATE,
        "",
    ),
    "creation unseen": (
        "U A@1, U B@2, D B@3, U C@4",
        "A 1-2 1, B 2-3 1, C 4- 1",
        LEFT_CENSORED,
        "A 1-2 0, B 2-3 0",
    ),
    "unseen then seen": (
        "U A@1, D A@2, I B@3",
        "A 1-2 1, B 3- 3",
        INCOMPLETE_HISTORY,
        "",
    ),
    "delete first": ("D A@1, I A@2", "A 2-1 2", INCOMPLETE_HISTORY, ""),
    "surplus delete last": (
        "I A@1, D A@2, D A@3",
        "A 1-2 1",
        SINGLE_ACTIVE_LABEL,
        "A 1-2 1",
    ),
    "surplus delete inside": (
        "I A@1, D A@2, D A@3, I A@4",
        "A 1-2 1, A 4-3 4",
        INCOMPLETE_HISTORY,
        "",
    ),
    "update of nothing": (
        "I A@1, D A@2, U B@3",
        "A 1-2 1, B 3- 1",
        INCOMPLETE_HISTORY,
        "",
    ),
    "delete of another value": (
        "I A@1, D B@2",
        "A 1- 1",
        SINGLE_ACTIVE_LABEL,
        "A 1-2 1",
    ),
    "null value": (
        "I ?@1, U A@2",
        "? 1- 1, A 2- 1",
        SINGLE_ACTIVE_LABEL,
        "? 1-2 1, A 2- 1",
    ),
    "undated update": ("I A@1, U B@?", "A 1- 1, B ?- 1", INCOMPLETE_HISTORY, ""),
    "tied times": (
        "I A@1, U B@1",
        "A 1-1 1, B 1- 1",
        SINGLE_ACTIVE_LABEL,
        "A 1-1 1, B 1- 1",
    ),
    "early delete among several": (
        "I A@1, I B@2, D C@3, I C@4",
        "A 1- 1, B 2- 2, C 4-3 4",
        PARALLEL_NO_UPDATE,
        "A 1- 1, B 2- 2, C 4-3 3",
    ),
    "only a delete": ("D A@1", "", INCOMPLETE_HISTORY, ""),
    "only a null update": ("U ?@1", "", LEFT_CENSORED, "? 1- 0"),
    None: ("I A@1, D A@2", "A 1- 1", None, ""),
    "no event type": ("? A@1", "", SINGLE_ACTIVE_LABEL, ""),
}


def make_scenario_events() -> list[dict]:
    """Return the change log events for all scenarios, using each scenario's name as its transaction id."""
    return [
        event
        for name, (history_spec, *_) in SCENARIOS.items()
        for event in make_history(name, history_spec)
    ]
