"""Chat formatting: conversations become training windows with a token budget.

Running sums of turn tokens cut a conversation into spans of whole turns. Each window opens
with the conversation's system turn and some of the turns before its span, as far as the
history budget goes; both are repeats and carry no loss. The loss mask covers the text of
each assistant turn once, in the window where it is new.

A very long conversation is formatted in stretches, by as many tasks. A first pass over its
token counts finds where windows begin, so stretches end between windows. Each gets copies of
the system turn and of the turns that its first window repeats.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paydecl.llm.common import saved, sized

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat models read as control tokens.
CONTROL = [START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
TAILS = "|".join(re.escape(string[1:]) for string in CONTROL)
PLAIN = re.compile(rf"([<\[])(\\*(?:{TAILS}))")
ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{TAILS}))")
TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)
TARGET = "assistant"
STRETCH = 1024  # turns formatted together, or a few more
NEW, RECENT, SYSTEM = range(3)  # what a row is to its stretch
WINDOWS = "conv_id long, stretch long, window long, text string, repeated int, loss array<struct<start: long, stop: long>>"
WINDOW_TYPE = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("window", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()), ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
CUT_TYPE = pa.schema([("_conv", pa.int64()), ("cuts", pa.list_(pa.struct([("turn", pa.int64()), ("history", pa.int64())]))), ("system", pa.int64())])
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string, escaped ones too."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(role))


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def spans_of(turns: Iterator[tuple], budget: int, history: int) -> Iterator[tuple[list[tuple], list[tuple]]]:
    """For each window, the turns that it repeats and those that are new.

    Turns are (role, text, tokens, part, ...); those that are not new come first. Against the
    history budget a turn counts at least one token, so empty turns don't pile up.
    """
    system, recent, kept, span, used, first = None, deque(), 0, [], 0, True

    def repeat(done: list[tuple]) -> int:
        """Choose what the next window repeats; returns its tokens."""
        nonlocal kept
        for turn in done:
            recent.append(turn)
            kept += max(1, turn[2])
            while kept > history and recent:
                kept -= max(1, recent.popleft()[2])
        return sum(t[2] for t in recent) + (system[2] if system else 0)

    def window() -> tuple[list[tuple], list[tuple]]:
        return [system] * (system is not None) + list(recent), span

    for turn in turns:
        if turn[3] != NEW:
            if turn[3] == SYSTEM:
                system = turn
            used, first = repeat([turn] if turn[3] == RECENT else []), False
            continue
        if span and used + turn[2] > budget:
            yield window()
            if first and span[0][0] == "system":
                system, span = span[0], span[1:]
            first = False
            span, used = [], repeat(span)
        span.append(turn)
        used += turn[2]
    if span:
        yield window()


def formatted(before: list[tuple], span: list[tuple]) -> tuple[str, int, list[dict]]:
    """The text of a window, how many turns it repeats, and where its targets are."""
    parts, at, loss = [], 0, []
    for k, (role, text, *_) in enumerate([*before, *span]):
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if k >= len(before) and role == TARGET:
            loss.append({"start": at + len(head), "stop": at + len(head) + len(body)})
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), len(before), loss


def find_cuts(turns: DataFrame, budget: int, history: int) -> DataFrame | None:
    """Where long conversations can be cut between two windows, about every STRETCH turns.

    One row per such conversation: its cuts, each with the first turn number after it and the
    first one that is repeated there, and the number of its system turn. A task reads a
    conversation's token counts in order, but none of its texts.
    """
    long = saved(turns.groupBy(F.col("conv_id").alias("_conv")).count().where(F.col("count") > STRETCH).select("_conv"))
    if long.isEmpty():
        return None
    slim = turns.select("conv_id", "role", F.lit("").alias("text"), "tokens", F.lit(NEW).alias("part"), "turn")
    slim = slim.join(long, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(rows(batches), key=lambda row: row[0]):
            cuts, system, seen, last = [], None, 0, None
            for before, span in spans_of((row[1:] for row in group), budget, history):
                if last is None and span[0][0] == "system":
                    system = span[0][4]
                if seen >= STRETCH and span[0][4] != last:
                    repeated = [turn[4] for turn in before if turn[4] != system]
                    cuts.append({"turn": span[0][4], "history": min([span[0][4], *(t for t in repeated if t is not None)])})
                    seen = 0
                seen, last = seen + len(span), span[-1][4]
            yield pa.RecordBatch.from_pylist([{"_conv": conv_id, "cuts": cuts, "system": system}], CUT_TYPE)

    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role")
    return saved(ordered.mapInArrow(plan, "_conv long, cuts array<struct<turn: long, history: long>>, system long"))


def in_stretches(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Turns with `stretch` and `part`, and copies of those that later stretches repeat.

    A stretch begins where a window does. It repeats the turns before it that fit the history,
    and the system turn if the conversation opens with one.
    """
    cuts = find_cuts(turns, budget, history)
    if cuts is None:
        return turns.withColumns({"stretch": F.lit(0).cast("long"), "part": F.lit(NEW)})
    place = lambda stretch, part: F.struct(stretch.cast("long").alias("stretch"), F.lit(part).alias("part"))
    turn = F.col("turn")
    own = F.coalesce(F.size(F.filter("cuts", lambda cut: cut.turn <= turn)), F.lit(0))
    later = F.transform("cuts", lambda cut, k: F.when((cut.history <= turn) & (turn < cut.turn), place(k + 1, RECENT)))
    opens = (F.col("role") == "system") & (turn == F.col("system"))
    system = F.when(opens, F.transform("cuts", lambda cut, k: place(k + 1, SYSTEM)))
    places = F.when(F.size("cuts") > 0, F.concat(F.array(place(own, NEW)), F.coalesce(system, F.array_compact(later)))).otherwise(F.array(place(F.lit(0), NEW)))
    found = turns.join(sized(cuts, 100_000), F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    return found.select(*turns.columns, F.inline(places))


def format_chats(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """Windows of all conversations from rows of (conv_id, turn, role, text, tokens).

    A window has at most `budget` tokens, unless one turn with what is repeated before it has
    more; no turn is cut or dropped. A window repeats as many of the turns before it as have
    `history` tokens, where an empty turn counts as one. Null roles and texts are empty, null tokens 0, and rows
    without conv_id form a conversation of their own. Repeated and tied rows all stay, in the
    order of turn, role and text. Other columns are ignored. `stretch` and `window` give the
    order of a conversation's windows.
    """
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("tokens", F.lit(0)).alias("tokens"))
    keys = ["conv_id", "stretch"]
    ordered = in_stretches(clean, budget, history).select(*keys, "role", "text", "tokens", "part", "turn").repartition(*keys).sortWithinPartitions(*keys, F.col("part") == NEW, F.desc("part"), "turn", "role", "text")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for (conv_id, stretch), group in groupby(rows(batches), key=lambda row: row[:2]):
            for k, window in enumerate(spans_of((row[2:6] for row in group), budget, history)):
                text, repeated, loss = formatted(*window)
                ready.append({"conv_id": conv_id, "stretch": stretch, "window": k, "text": text, "repeated": repeated, "loss": loss})
                if len(ready) == 256:
                    yield pa.RecordBatch.from_pylist(ready, WINDOW_TYPE)
                    ready = []
        yield pa.RecordBatch.from_pylist(ready, WINDOW_TYPE)

    return ordered.mapInArrow(build, WINDOWS)


def read_back(windows: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss mask.

    Both are read from the formatted text alone, window by window, so that a conversation of
    any length needs the memory of one window. A digest runs over its conversation in order,
    so unlike the formatting it is the work of one task.
    """
    ordered = windows.repartition("conv_id").sortWithinPartitions("conv_id", "stretch", "window")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(rows(batches), key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted = 0
            for _, _, _, text, repeated, spans in group:
                formatted += len(text)
                for role, body in TURN.findall(text)[repeated:]:
                    turns.update(f"{unescape_role(role)}\n{unescape(body)}\n".encode())
                    n_turns += 1
                for span in spans:
                    target = unescape(text[span["start"] : span["stop"]])
                    loss.update(target.encode())
                    loss_chars += len(target)
            yield pa.RecordBatch.from_arrays(
                [pa.array([conv_id], pa.int64()), pa.array([n_turns]), pa.array([turns.hexdigest()]), pa.array([loss_chars]), pa.array([loss.hexdigest()]), pa.array([formatted])],
                ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return ordered.mapInArrow(digest, DIGESTS)
