"""Repair of conversations, so that the roles alternate as models expect.

A repaired conversation is empty, or has an optional system message followed by
pairs of user and assistant messages.  The cheapest edits lead there: Keep a
message, give it the Role of user or assistant, Delete it, or Insert an empty
one.  Among equally cheap repairs, the one whose edit initials come first in
ASCII order wins.

Every conversation is read once, in order, by a Viterbi search over four states
(nothing yet, after a system, a user, an assistant message).  The best repair
that leads to each state is a path in a tree of edits whose nodes know their
children.  Paths that lose are pruned.  Edits that all remaining paths share are
final: they leave memory at once, so a task holds only the edits still in
question.  Only a tie that later messages decide keeps more: in a run of messages
by one role, the end tells where to begin, so the run stays in memory until then.
Ties compare the whole edits in question; the order of the paths is carried
along, so that no comparison has to walk them again.

Messages are taken by turn (nulls first), then role and text.  A null text is
blank, a null role is none of the three; a null ``conv_id`` is a conversation
like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import ensure_importable

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
#: From any state, this much more at most buys what follows any other one: an
#: inserted assistant message and a deleted system message.
DETOUR = COSTS[INSERT] + COSTS[DELETE]
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
#: The role initials that may follow each state; a state is named by the
#: initial of the last message, the first one by an empty name.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
WHITE_SPACE = " \t\n\x0b\x0c\r"
BATCH = 10_000


def mark_faults(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and each message's first ``fault``, in
    order within each conversation, every conversation in one partition."""
    last = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE)), F.lit(1))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(last == "", BLANK)
        .when(F.row_number().over(same) > 1, DUPLICATE)
        .when(~last.isin(".", "!", "?"), TRUNCATED)
    )
    # The window needs no exchange of its own.
    rows = messages.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


class _Edit:
    """A node of the tree: an edit, the message it is about, and its children
    on paths that are still in the race.  ``after`` has the deletions that follow
    on all paths alike."""

    __slots__ = ("parent", "children", "edit", "role", "message", "after")

    def __init__(self, parent: _Edit | None, edit: str, role: str | None, message: tuple | None):
        self.parent, self.children, self.edit, self.role, self.message = parent, set(), edit, role, message
        self.after: list[tuple] = []
        if parent:
            parent.children.add(self)


def _inserts(state: str) -> Iterator[tuple[str, str]]:
    """States that up to two inserted messages reach, with their initials."""
    yield state, ""
    first = "a" if state == "u" else "u"
    yield first, first
    if state in ("", "s"):
        yield "a", "ua"


class Repair:
    """The search over one conversation.  ``add`` takes the next message and
    ``finish`` ends it; both return the edits that have become final, as
    ``(edit, role, message)``."""

    def __init__(self) -> None:
        self.root = _Edit(None, "", None, None)
        #: The best path to each state and its cost, in the order of their edits.
        self.paths: dict[str, tuple[int, _Edit]] = {"": (0, self.root)}

    def _settle(self, options: list[tuple[str, int, tuple[int, str], list[tuple]]]) -> list[tuple]:
        """Keeps the best option for each state: ``(state, cost, order, steps)``
        where ``order`` is the rank of the path it goes on from and the initials
        of the steps it adds."""
        best: dict[str, tuple] = {}
        for option in options:
            known = best.get(option[0])
            if known is None or option[1:3] < known[1:3]:
                best[option[0]] = option
        old = [node for _, node in self.paths.values()]
        limit = min(option[1] for option in best.values()) + DETOUR
        best = {state: option for state, option in best.items() if option[1] <= limit}
        self.paths = {}
        for state, cost, (rank, _), steps in sorted(best.values(), key=lambda o: o[2]):
            node = old[rank]
            for step in steps:
                node = _Edit(node, *step)
            self.paths[state] = (cost, node)
        live = {node for _, node in self.paths.values()}
        for node in old:
            while node is not self.root and not node.children and node not in live:
                node.parent.children.discard(node)
                node = node.parent
        final = []
        while self.root not in live and len(self.root.children) == 1:
            (self.root,) = self.root.children
            self.root.parent = None
            final += [(self.root.edit, self.root.role, self.root.message), *self.root.after]
        return final

    def _delete(self, message: tuple) -> list[tuple]:
        """Deletes a message on every path."""
        self.paths = {state: (cost + COSTS[DELETE], node) for state, (cost, node) in self.paths.items()}
        nodes = [node for _, node in self.paths.values()]
        deletion = (DELETE, None, message)
        if nodes == [self.root]:
            return [deletion]
        if not nodes[0].after:
            for node in nodes:
                node.after = nodes[0].after
        nodes[0].after.append(deletion)
        return []

    def add(self, message: tuple, initial: str, fault: str | None) -> list[tuple]:
        if fault in (BLANK, DUPLICATE):
            return self._delete(message)
        options = []
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for rank, (state, (cost, _)) in enumerate(self.paths.items()):
            # An insertion before a deletion never comes first among equals.
            options.append((state, cost + COSTS[DELETE], (rank, DELETE), [(DELETE, None, message)]))
            for reached, added in _inserts(state):
                before = [(INSERT, ROLES[i], None) for i in added]
                paid = cost + extra + COSTS[INSERT] * len(added)
                for to in NEXT[reached]:
                    if to == initial:
                        options.append((to, paid, (rank, INSERT * len(added) + KEEP), [*before, (KEEP, None, message)]))
                    elif to in ROLES:
                        order = (rank, INSERT * len(added) + REROLE)
                        options.append((to, paid + COSTS[REROLE], order, [*before, (REROLE, ROLES[to], message)]))
        return self._settle(options)

    def finish(self) -> list[tuple]:
        options = []
        for rank, (state, (cost, _)) in enumerate(self.paths.items()):
            for reached, added in _inserts(state):
                if reached in FINAL:
                    steps = [(INSERT, ROLES[i], None) for i in added]
                    options.append(("", cost + COSTS[INSERT] * len(added), (rank, INSERT * len(added)), steps))
        return self._settle(options)


STEPS = "conv_id long, edit string, turn long, fault string, old_role string, role string, text string"


def _repaired(batches: Iterator) -> Iterator:
    """Arrow batches of marked messages to batches of ``STEPS``."""
    import pyarrow as pa

    schema = pa.schema(
        [("conv_id", pa.int64()), ("edit", pa.string()), ("turn", pa.int64())]
        + [(c, pa.string()) for c in ("fault", "old_role", "role", "text")]
    )
    rows: list[tuple] = []

    def keep(conv_id: int | None, final: list[tuple]) -> None:
        for edit, role, message in final:
            turn, fault, old_role, text = message or (None, None, None, "")
            rows.append((conv_id, edit, turn, fault, old_role, old_role if edit == KEEP else role, text))

    def flush() -> Any:
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        return batch

    search, current = None, None
    for batch in batches:
        for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if search is None or conv_id != current:
                if search:
                    keep(current, search.finish())
                search, current = Repair(), conv_id
            # A message that must go needs no text while others are in question.
            kept_text = None if fault in (BLANK, DUPLICATE) else text
            keep(current, search.add((turn, fault, role, kept_text), (role or "")[:1], fault))
            if len(rows) >= BATCH:
                yield flush()
    if search:
        keep(current, search.finish())
    if rows:
        yield flush()


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits of every conversation, in order: ``conv_id``, ``edit`` (K, R, D
    or I), ``turn``, ``fault`` and ``old_role`` of the message, and its ``role``
    and ``text`` after the repair.  An inserted message has no turn; a deleted
    one has no role, and no text if it was blank or a duplicate.  All edits of a
    conversation lie in one partition, in order."""
    ensure_importable(messages.sparkSession)
    return mark_faults(messages).mapInArrow(_repaired, STEPS)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
LEGAL = {"su", "ua", "au"}


class _Summary:
    """Counts and digests of one conversation, from its edits in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.audit, self.digest = conv_id, bytearray(), hashlib.sha256()
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = self.illegal = self.cost = 0
        self.is_first = True

    def add(self, edit: str, turn: int | None, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != DELETE:
            self.digest.update((("" if self.is_first else "\n") + f"{role}:{text}").encode())
            self.is_first = False
        if edit == INSERT:
            return
        if fault:
            self.faults[fault] += 1
        initial = (old_role or "")[:1]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in LEGAL
        self.last_initial = initial
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def _summarised(batches: Iterator) -> Iterator:
    import pyarrow as pa

    names = [column.split()[0] for column in SUMMARY.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    now, rows = None, []
    for batch in batches:
        for conv_id, *step in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or conv_id != now.conv_id:
                if now:
                    rows.append(now.row())
                now = _Summary(conv_id)
            now.add(*step)
        if rows:
            yield batch_of(rows)
            rows = []
    if now:
        yield batch_of([now.row()])


def summarise_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` (missing turns), the number of
    ``blank``, ``duplicate`` and ``truncated`` messages, ``illegal`` (neighbours
    whose roles may not follow each other), the ``cost`` of the repair, ``audit``
    (its edits) and the SHA-256 of the repaired messages, one ``role:text`` per
    line.  Reads each partition's edits in the order they are made."""
    return repair_conversations(messages).mapInArrow(_summarised, SUMMARY)
