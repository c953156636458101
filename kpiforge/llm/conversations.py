"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has at most one system message followed by pairs of a user's and an
assistant's message. Rows may be kept, given another role or deleted, and empty messages inserted.

All paths of edits form a directed acyclic graph of the rows, the role reached and the messages inserted
so far. A path has one whole number as its weight: the high digits are its cost, and each edit's letter
has a low digit of its own at the edit's position, with zeros after the last one. The smaller number is
thus the cheaper path and, among equally cheap ones, that whose letters come first in the alphabet, so
plain minima decide everything.

Rows come in order and are read once. Of a conversation only its letters are kept, in full numbers of
`WIDTH` digits, while the digest of the repaired messages is carried along each path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NOT_SPACE = r"[^\x20\x09-\x0D]"
COSTS = {"Keep": 0, "Rerole": 1, "Delete": 2, "Insert": 5}
UNFINISHED = 5  # for a truncated message that stays
LETTERS = "\0DIKR"  # a letter's digit is its place here
DIGIT, WIDTH = 3, 300  # bits of a digit; digits before they are put aside
# Inserting is never cheapest: deleting the message beside an inserted one costs less and leaves
# the roles in order. Two insertions in all are therefore enough to weigh them against other edits.
MOST_INSERTED = 2

# The role reached, and those that may follow with the role they lead to.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


class Path:
    """The cheapest edits that lead to one node: their weight, letters put aside, and the messages they leave."""

    __slots__ = ("weight", "aside", "digest", "empty")

    def __init__(self, weight: int, aside: tuple | None = None, digest=None, empty: bool = True):
        self.weight, self.aside, self.digest, self.empty = weight, aside, digest or hashlib.sha256(), empty

    def step(self, weight: int, message: bytes | None) -> Path:
        if message is None:
            return Path(weight, self.aside, self.digest, self.empty)
        digest = self.digest.copy()
        digest.update(message if self.empty else b"\n" + message)
        return Path(weight, self.aside, digest, False)


class Repair:
    """Finds the cheapest edits of one conversation, whose messages are added in order."""

    # From the lowest bit: letters, the order of the letters put aside, the cost.
    ORDER = DIGIT * WIDTH
    COST = ORDER + 8

    def __init__(self):
        self.rows = 0  # messages since letters were put aside
        self.paths = {("", 0): Path(0)}
        self._insert()

    def _edit(self, name: str, inserted: int, more: int = 0) -> int:
        position = self.rows + inserted
        return (COSTS[name] + more << self.COST) + (LETTERS.index(name[0]) << DIGIT * (WIDTH - 1 - position))

    def _insert(self) -> None:
        for inserted in range(MOST_INSERTED):
            weight = self._edit("Insert", inserted)
            for role in FOLLOWS:
                path = self.paths.get((role, inserted))
                for new in FOLLOWS[role] if path else ():
                    node = (new, inserted + 1)
                    if new in ROLES and (node not in self.paths or path.weight + weight < self.paths[node].weight):
                        self.paths[node] = path.step(path.weight + weight, f"{ROLES[new]}:".encode())

    def add(self, role: str, text: str, unusable: bool, truncated: bool) -> None:
        """Weigh all edits of the next message; an unusable one can only be deleted."""
        more = UNFINISHED if truncated else 0
        best: dict[tuple[str, int], tuple[int, Path, str | None]] = {}
        edits = [(self._edit("Delete", n), self._edit("Keep", n, more), self._edit("Rerole", n, more)) for n in range(MOST_INSERTED + 1)]
        for (last, inserted), path in self.paths.items():
            delete, keep, rerole = edits[inserted]
            options = [(last, delete, None)]
            if not unusable:
                options += [(new, rerole, ROLES[new]) for new in FOLLOWS[last] if new in ROLES]
                if role[:1] in FOLLOWS[last]:
                    options.append((role[:1], keep, role))
            for new, weight, kept in options:
                found = best.get((new, inserted))
                if found is None or path.weight + weight < found[0]:
                    best[new, inserted] = path.weight + weight, path, kept
        self.paths = {node: path.step(weight, None if kept is None else f"{kept}:{text}".encode())
                      for node, (weight, path, kept) in best.items()}
        self.rows += 1
        if self.rows == WIDTH - 2 * MOST_INSERTED:
            self._put_aside()
        self._insert()

    def _put_aside(self) -> None:
        """Replace the letters of the messages so far, in every weight, by their order among all paths."""
        low = DIGIT * (WIDTH - self.rows)
        letters = {node: (path.weight & (1 << self.COST) - 1) >> low for node, path in self.paths.items()}
        order = {value: i for i, value in enumerate(sorted(set(letters.values())))}
        for node, path in self.paths.items():
            path.aside = (path.aside, letters[node] & (1 << DIGIT * self.rows) - 1, self.rows)
            path.weight = (path.weight >> self.COST << self.COST) + (order[letters[node]] << self.ORDER) + (
                (path.weight & (1 << low) - 1) << DIGIT * self.rows)
        self.rows = 0

    def result(self) -> tuple[int, str, str]:
        """Cost, letters of the edits, and digest of the repaired messages."""
        path = min((path for (role, _), path in self.paths.items() if role in COMPLETE), key=lambda path: path.weight)
        parts, aside = [(path.weight & (1 << self.ORDER) - 1, WIDTH)], path.aside
        while aside:
            aside, letters, length = aside
            parts.append((letters, length))
        audit = "".join(LETTERS[letters >> DIGIT * (length - 1 - i) & (1 << DIGIT) - 1] for letters, length in reversed(parts) for i in range(length))
        return path.weight >> self.COST, audit.rstrip("\0"), path.digest.hexdigest()


class Conversation:
    """Counts the faults of one conversation and repairs it."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.repair = conv_id, Repair()
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first = self.turn = self.role = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn, self.turns = turn, self.turns + 1
        self.illegal += self.role is not None and self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        truncated = bool(end) and not repeated and end not in ".!?"
        self.blank += not end
        self.duplicate += bool(end) and repeated
        self.truncated += truncated
        self.repair.add(role, text, not end or repeated, truncated)

    def result(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result()


SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
ORDER = ["turn", "role", "text"]


def _complete(messages: DataFrame) -> DataFrame:
    return messages.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Count the faults of every conversation and find its cheapest repair.

    `messages` has `conv_id` and `turn` (whole numbers), `role` and `text`. They are taken by turn, null
    first, then by role and text. A null role or text counts as one space, and messages without a
    `conv_id` as one conversation. Returns for each conversation:

    - `gaps`: turns missing between the first and the last;
    - `blank`, `duplicate`, `truncated`: messages without text, with the role and text of an earlier one,
      or that end without `.`, `!` or `?`; each message counts once, in this order;
    - `illegal`: neighbours other than system-user, user-assistant and assistant-user;
    - `cost` and `audit`: the cheapest edits, and their initials in order (Keep, Rerole, Delete, Insert);
    - `repaired_sha256`: digest of the repaired messages, as `role:text` lines.

    An empty table gives an empty result. Other columns are ignored. A conversation of any length is read
    message by message in one task, since a digest can only be computed in order.
    """
    # One shuffle serves the search for earlier copies and the order of messages.
    rows = _complete(messages).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("repeated", F.row_number().over(copies) > 1).sortWithinPartitions("conv_id", *ORDER, "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        types = [pa.string() if field.endswith("string") else pa.int64() for field in SCHEMA.split(", ")]
        current = None
        for batch in batches:
            done = []
            for conv_id, *message in zip(*(batch[c].to_pylist() for c in ("conv_id", *ORDER, "repeated"))):
                if current is None or current.conv_id != conv_id:
                    done += [current.result()] if current else []
                    current = Conversation(conv_id)
                current.add(*message)
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], kind) for i, kind in enumerate(types)], names)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(current.result(), types)], names)

    return rows.mapInArrow(run, SCHEMA)


def repaired_messages(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages that remain after the edits of `repair_conversations`, in their new roles.

    Returns `conv_id`, `position` (from 1), `role` and `text`.
    """
    rows = _complete(messages).withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy(*ORDER)))
    # Nothing is ever inserted, so each message has the letter at its own place.
    edits = repairs.select(F.col("conv_id").alias("id"), F.posexplode(F.split("audit", "")).alias("at", "edit"))
    kept = rows.join(edits, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("n") == F.col("at") + 1)).where("edit != 'D'")
    order = Window.partitionBy("conv_id").orderBy("n")
    system = F.first(F.col("role").startswith("s") & (F.col("edit") == "K")).over(order).cast("int")
    kept = kept.withColumn("position", F.row_number().over(order)).withColumn("odd", (F.col("position") - system) % 2 == 1)
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("odd"), ROLES["u"]).otherwise(ROLES["a"])
    return kept.select("conv_id", "position", role.alias("role"), "text")
