"""Format conversations with a chat template and find which characters to train on.

The template is a black box, any function from turns to text. Successive prefixes of a conversation
are rendered and compared: what the output gains with a turn is that turn's span, and a prefix whose
output isn't the start of the next one shows a template that rewrites history.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
PROBE = "\uE000"
STRETCH = 8


def marked_turns(turns: list[Turn]) -> str:
    """The default template: ``### role: text </turn>`` and a line break per turn.

    Control characters inside a role or text are escaped, so no text can end or start a turn.
    """
    return "".join(f"### {escape(role, ':')}: {escape(text)} </turn>\n" for role, text in turns)


def escape(text: str, more: str = "") -> str:
    return re.sub(rf"([\\#<{more}])", r"\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def parse_marked_turns(formatted: str) -> list[Turn]:
    """The turns in an output of :func:`marked_turns`."""
    found = re.findall(r"### ((?:[^\\:]|\\.)*): ((?:[^\\<]|\\.)*) </turn>\n", formatted, flags=re.S)
    return [(unescape(role), unescape(text)) for role, text in found]


def turn_spans(turns: list[Turn], render: Callable[[list[Turn]], str]) -> tuple[str, list[tuple[int, int]] | None]:
    """The rendered conversation and where each turn's text lies in it, escaped as it is there.

    Successive prefixes are rendered within stretches of STRETCH turns first, so the work grows with
    the conversation and not with its square. What the turns gain there, put together, must be the
    whole rendering; if it isn't, the prefixes of the whole conversation are rendered, which shows
    whether the template rewrites history (the spans are then null) or only reads earlier turns.
    """
    whole, opening = render(turns), len(render([]))
    for stretch in (STRETCH, len(turns) + 1):
        at, spans = opening, []
        for gain, start, end in _gains(turns, render, stretch):
            if not whole.startswith(gain, at):
                break
            spans.append((at + start, at + end))
            at += len(gain)
        if at == len(whole) and len(spans) == len(turns):
            return whole, spans
    return whole, None


def _gains(turns: list[Turn], render: Callable[[list[Turn]], str], stretch: int) -> Iterator[tuple[str, int, int]]:
    """What each turn adds to the rendering of those before it in its stretch, and its text's place there.

    The text is what differs from the same turn with an empty text. Where that leaves a choice, a
    private-use character in the text's stead shows its place. Ends early at an output that doesn't
    start with the one before.
    """
    before = ""
    for k, (role, text) in enumerate(turns):
        earlier = turns[k - k % stretch:k]
        if not earlier:
            before = render([])
        full, empty = render([*earlier, (role, text)]), render([*earlier, (role, "")])
        if not full.startswith(before):
            return
        size, start = len(full) - len(empty), len(commonprefix([empty, full]))
        if size and full[start - 1] == full[start - 1 + size]:
            start = len(commonprefix([empty, render([*earlier, (role, PROBE)])]))
        yield full[len(before):], start - len(before), start - len(before) + size
        before = full


def format_conversations(rows: DataFrame, render: Callable[[list[Turn]], str] = marked_turns,
                         trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` of a table of ``conv_id, turn, role, text``.

    Returns ``formatted``, ``loss_spans`` (start and end of each trained text in ``formatted``, in
    code points) and ``rewrites_history`` (then no text can be located and the spans are empty).
    Turns are ordered by turn, role and text, nulls first; null roles and texts are empty, a null
    ``conv_id`` is a conversation of its own, and repeated rows are repeated turns.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    talks = rows.groupBy("conv_id").agg(turns.alias("turns"))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                out = []
                for talk in batch.column("turns"):
                    said = [(t["role"], t["text"]) for t in talk.as_py()]
                    text, spans = turn_spans(said, render)
                    trained = [{"start": s, "end": e} for (role, _), (s, e) in zip(said, spans or []) if role == trained_role]
                    out.append((text, trained, spans is None))
                texts, spans, rewrites = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), pa.array(texts, pa.string()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     pa.array(rewrites, pa.bool_())], ["conv_id", "formatted", "loss_spans", "rewrites_history"])

    return talks.mapInArrow(
        run, f"conv_id {kind}, formatted string, loss_spans array<struct<start:long,end:long>>, rewrites_history boolean")


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Read the turns and the trained texts back from formatted conversations, as counts and digests."""
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("formatted"), batch.column("loss_spans")):
                text = text.as_py()
                turns = parse_marked_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans.as_py())
                out.append((len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            columns = zip(*out) if out else [[]] * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *map(pa.array, columns, types)], [
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
