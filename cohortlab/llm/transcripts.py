"""Recover the turns of a chat transcript and render them in one canonical form.

Transcripts mark speakers in many ways, or not at all.  A hidden Markov model has
two states per role, for the first and for later lines of a turn, and sees of each
line its speaker marker and a few features.  The most likely state sequence
(Viterbi) gives the turns.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = re.compile(r"^(?:[\s*#>\[(<|]*([^\W\d_]{1,12})[\s*\])>|]*[:>\-–]+[\s*]*|\s*([>$])\s+)")
#: Speaker markers that are told apart; rarer ones count as one.
MARKERS = 200


def marker_of(line: str) -> str:
    """The word or prompt sign that a line names its speaker by, or an empty string."""
    found = MARKER.match(line)
    return (found[1] or found[2]).lower() if found else ""


def line_features(line: str) -> tuple[str, str]:
    """Speaker marker, and the line's length class with whether it asks a question or is blank."""
    text = line.strip()
    shape = "blank" if not text else f"{min(len(text) // 40, 5)}{'?' if text.endswith('?') else ''}"
    return marker_of(line), shape


class RoleModel:
    """Log probabilities of a hidden Markov model from counts of ``(kind, state, value)``."""

    def __init__(self, counts: dict[tuple[str, str, str], int]):
        self.states = sorted({state for kind, state, _ in counts if kind == "marker"})
        self.tables = {kind: self._table(kind, counts) for kind in ("marker", "shape", "next")}
        self.start = np.array([self.tables["next"].get((s, "^"), self.tables["next"]["", "^"]) for s in self.states])

    def _table(self, kind: str, counts: dict) -> dict[tuple[str, str], float]:
        own = {(s, v): n for (k, s, v), n in counts.items() if k == kind}
        values = {v for _, v in own} | {"other", "^"}
        group = (lambda s, v: v) if kind == "next" else (lambda s, v: s)
        total = Counter()
        for (s, v), n in own.items():
            total[group(s, v)] += n
        table = {(s, v): float(np.log((own.get((s, v), 0) + 0.1) / (total[group(s, v)] + 0.1 * len(values))))
                 for s in self.states for v in values}
        return table | {("", v): float(np.log(0.1 / (0.1 * len(values) + 1))) for v in values}

    def roles(self, lines: list[str]) -> list[str]:
        """The most likely state of each line; ties go to the state that sorts first."""
        step = np.array([[self.tables["next"].get((after, before), self.tables["next"]["", "^"]) for after in self.states]
                         for before in self.states])
        best, back = self.start, []
        for i, line in enumerate(lines):
            marker, shape = line_features(line)
            seen = np.array([self.tables["marker"].get((s, marker), self.tables["marker"][s, "other"])
                             + self.tables["shape"].get((s, shape), self.tables["shape"][s, "other"]) for s in self.states])
            if i:
                paths = best[:, None] + step
                back.append(paths.argmax(axis=0))
                best = paths.max(axis=0)
            best = best + seen
        state, path = int(np.argmax(best)), []
        for previous in reversed(back):
            path.append(state)
            state = int(previous[state])
        return [self.states[s] for s in [state, *reversed(path)]]

    def announces(self, role: str, marker: str) -> bool:
        """Whether a marker is typical for the first line of this role's turns rather than for later ones."""
        chance = self.tables["marker"]
        return bool(marker) and chance.get((f"{role}/first", marker), -99.0) > 1 + chance.get((f"{role}/later", marker), -9.0)


def train_roles(labelled: DataFrame) -> RoleModel | None:
    """Fit on transcripts whose lines are known.

    ``labelled`` has a column ``lines``: an array of ``(role, first, text)`` in
    order, where ``first`` marks the first line of a turn.  All rows count; only
    the counts leave the tasks.  None if there is no line.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for lines in batch["lines"]:
                before = "^"
                for line in lines if lines is not None else []:
                    state = f"{line['role']}/{'first' if line['first'] else 'later'}"
                    marker, shape = line_features(line["text"] or "")
                    seen.update([("marker", state, marker), ("shape", state, shape), ("next", state, before)])
                    before = state
            yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["kind", "state", "value", "n"])

    counts = labelled.select("lines").mapInPandas(count, "kind string, state string, value string, n long").groupBy(
        "kind", "state", "value").agg(F.sum("n").alias("n"))
    frequent = counts.orderBy(F.desc(F.when(F.col("kind") != "marker", F.lit(1 << 60)).otherwise(F.col("n"))),
                              "kind", "state", "value").limit(20 * MARKERS)
    found = {(r.kind, r.state, r.value): r.n for r in frequent.collect()}
    return RoleModel(found) if found else None


def parse_transcripts(transcripts: DataFrame, model: RoleModel, conv_id: str = "conv_id",
                      text: str = "transcript") -> DataFrame:
    """``conv_id, turns, rendered`` of every row; other columns are ignored.

    ``turns`` is an array of ``(role, text)`` without speaker markers, and
    ``rendered`` writes each as a ``<|role|>`` line followed by its text.  A null or
    blank transcript has no turns.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)

    def turns_of(transcript: str | None) -> list[dict]:
        lines, turns = (transcript or "").strip().split("\n"), []
        if lines == [""]:
            return turns
        for line, state in zip(lines, shared.value.roles(lines)):
            role, place = state.rsplit("/", 1)
            if place == "first" or not turns or turns[-1]["role"] != role:
                known = shared.value.announces(role, marker_of(line))
                turns.append({"role": role, "text": MARKER.sub("", line, count=1) if known else line})
            else:
                turns[-1]["text"] += "\n" + line
        return [t | {"text": t["text"].strip()} for t in turns]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            turns = [turns_of(t if isinstance(t, str) else None) for t in batch["text"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"].to_numpy(), "turns": turns,
                                "rendered": ["\n".join(f"<|{t['role']}|>\n{t['text']}" for t in ts) for ts in turns]})

    return transcripts.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(text).alias("text")).mapInPandas(
        parse, "conv_id long, turns array<struct<role: string, text: string>>, rendered string")
