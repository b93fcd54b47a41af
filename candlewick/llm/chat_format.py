"""Records of any layout as conversations in one markup, with the spans that training scores.

A record's nested field paths are hashed, and the hash selects the mapping that
says where the record keeps its turns. A conversation is then written as marked
turns; control strings inside its texts are escaped, and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """A record layout, given by an example, and the role and text of each of its turns.

    Roles and texts that start with ``$`` are paths in the record, or in every
    element of the list ``each``; several paths of one text are joined by an
    empty line. ``number`` is the path of a turn's place among the records of its conversation.
    """

    example: str
    turns: tuple[tuple[str, str | tuple[str, ...]], ...]
    each: str | None = None
    number: str | None = None


LAYOUTS = (
    Layout('{"turn": 0, "role": "", "text": ""}', (("$.role", "$.text"),), number="$.turn"),
    Layout('{"messages": [{"role": "", "content": ""}]}', (("$.role", "$.content"),), each="$.messages"),
    Layout('{"conversations": [{"from": "", "value": ""}]}', (("$.from", "$.value"),), each="$.conversations"),
    Layout('{"prompt": "", "completion": ""}', (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout('{"prompt": "", "response": ""}', (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout('{"question": "", "answer": ""}', (("user", "$.question"), ("assistant", "$.answer"))),
    Layout('{"instruction": "", "output": ""}', (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout('{"instruction": "", "input": "", "output": ""}',
           (("user", ("$.instruction", "$.input")), ("assistant", "$.output"))),
    Layout('{"system": "", "prompt": "", "completion": ""}',
           (("system", "$.system"), ("user", "$.prompt"), ("assistant", "$.completion"))),
)
ROLES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}

START, END, SCORED = "<|im_start|>", "<|im_end|>", "assistant"
#: Strings that tokenizers may read as control tokens. Each starts with a bracket that it holds nowhere else,
#: so no two of them overlap and a backslash behind the bracket neither makes nor hides another one.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
PLAIN = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROL))
ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\+" + re.escape(c[1:]) for c in CONTROL))
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

TURNS = "array<struct<turn: bigint, role: string, text: string>>"
FORMATTED = "part bigint, text string, loss array<struct<start: bigint, length: bigint>>"
DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def fingerprint(record: Column) -> Column:
    """A hash of all nested field paths of a ``variant``, whatever the types and the order of its fields."""
    shape = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\([0-9,]+\))?(?=[,>])", "")
    return F.xxhash64(shape)


def _turns(layout: Layout) -> Column:
    """The turns of a record of this layout, as ``TURNS``."""

    def get(path: str, within: str) -> str:
        return f"variant_get({within}, '{path}', 'string')" if path.startswith("$") else f"'{path}'"

    def turn(role: str, text: str | tuple[str, ...], number: str, within: str) -> str:
        paths = [text] if isinstance(text, str) else text
        texts = ", ".join(f"nullif({get(p, within)}, '')" for p in paths)
        return (f"named_struct('turn', {number}, 'role', {get(role, within)}, "
                f"'text', concat_ws('\\n\\n', {texts}))")

    if layout.each:
        role, text = layout.turns[0]
        items = f"variant_get(record, '{layout.each}', 'array<variant>')"
        return F.expr(f"transform({items}, (x, i) -> {turn(role, text, 'CAST(i AS BIGINT)', 'x')})").cast(TURNS)
    number = f"variant_get(record, '{layout.number}', 'bigint')" if layout.number else None
    rows = [turn(role, text, number or f"{i}L", "record") for i, (role, text) in enumerate(layout.turns)]
    return F.expr(f"array({', '.join(rows)})").cast(TURNS)


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One row (conv_id, turn, role, text) for each turn of ``records`` (conv_id, record ``variant``).

    Other names of the usual roles are replaced by those. A null text or role
    is empty. Records of unknown layouts and records without turns give no row; see ``unknown_layouts``.
    """
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        known = fingerprint(F.parse_json(F.lit(layout.example)))
        turns = F.when(F.col("layout") == known, _turns(layout)).otherwise(turns)
    found = (records.select("conv_id", "record", fingerprint(F.col("record")).alias("layout"))
             .select("conv_id", F.explode(turns).alias("t")))
    role = F.coalesce("t.role", F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return found.select("conv_id", "t.turn", F.coalesce(F.try_element_at(names, role), role).alias("role"),
                        F.coalesce("t.text", F.lit("")).alias("text"))


def unknown_layouts(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Layouts without a mapping: how many records have them, and the schema of one of these."""
    known = [fingerprint(F.parse_json(F.lit(layout.example))) for layout in layouts]
    return (records.select(fingerprint(F.col("record")).alias("layout"), F.schema_of_variant("record").alias("schema"))
            .where(~F.col("layout").isin(known)).groupBy("layout")
            .agg(F.count("*").alias("n_records"), F.min("schema").alias("schema")))


def escape(text: str) -> str:
    """``text`` without control strings: each gets one more backslash behind its bracket."""
    return PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def _mark(role: str, text: str) -> tuple[str, int]:
    """A marked turn, and where its text starts in it."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    return head + escape(text) + END + "\n", len(head)


def _role(marked: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(marked))


def format_conversations(turns: DataFrame, part_chars: int = 1_000_000) -> DataFrame:
    """Conversations (conv_id, part, text, loss) written from ``turns`` (conv_id, turn, role, text).

    Turns are in order of ``turn``, nulls first, then role and text; repeated
    rows are turns of their own. ``loss`` holds the start and length, in code
    points, of every assistant text within ``text``. A conversation has one
    row, or one for every ``part_chars`` characters that its turns fill, so
    tasks hold no more than that and a turn. The rows of a conversation stand together, in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(conv, part, texts, loss):
            return pa.RecordBatch.from_pydict(
                {"conv_id": [conv], "part": [part], "text": ["".join(texts)], "loss": [loss]}, schema=schema)

        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()),
                            ("loss", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))])
        done: list[pa.RecordBatch] = []
        held = 0
        current, part, texts, size, loss = None, -1, [], 0, []
        for batch in batches:
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if part >= 0 and (conv != current or size >= part_chars):
                    done.append(row(current, part, texts, loss))
                    held += size
                    part, texts, size, loss = part + 1 if conv == current else 0, [], 0, []
                    if held >= part_chars or len(done) >= 1000:
                        yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                        done, held = [], 0
                part, current = max(part, 0), conv
                marked, start = _mark(role, text)
                if role == SCORED:
                    loss.append({"start": size + start, "length": len(marked) - start - len(END) - 1})
                texts.append(marked)
                size += len(marked)
        if part >= 0:
            done.append(row(current, part, texts, loss))
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, "conv_id bigint, " + FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, or of one part of it."""
    return [(_role(m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says when it is read back: its turns and the texts under the loss mask.

    Expects the rows of a conversation together and in order, as ``format_conversations`` leaves them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "part", "text", "loss")))

        def digest(parts: Iterator[tuple]) -> tuple:
            turns, scored, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            for _, _, text, loss in parts:
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    counts[0] += 1
                for span in loss:
                    said = unescape(text[span["start"]:span["start"] + span["length"]])
                    scored.update(said.encode())
                    counts[1] += len(said)
                counts[2] += len(text)
            return counts[0], turns.hexdigest(), counts[1], scored.hexdigest(), counts[2]

        found = []
        for conv, parts in groupby(rows(), key=lambda r: r[0]):
            found.append((conv, *digest(parts)))
            if len(found) == 5000:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*found))), schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*found))), schema=schema)

    columns = [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
               ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    schema, names = pa.schema(columns), [name for name, _ in columns]
    return formatted.mapInArrow(run, "conv_id bigint, " + DIGESTS)


def turn_records(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as records of one turn each."""
    return turns.select("conv_id", F.to_variant_object(F.struct("turn", "role", "text")).alias("record"))
