"""Chat training texts from records of many layouts.

Instruction data comes as prompts with completions, as instructions with inputs
and outputs, or as lists of messages under various names.  Each record is told
apart by its schema fingerprint, a hash of its nested field paths, which selects
a declared :class:`Layout`; the layout says which fields become which turns.  To
support another layout, add one with an example record.

Turns are then written by a :class:`Template`.  A text that holds a control
string gets a backslash inside it, so that markers are never found within texts,
and :func:`read_turns` gives back the turns exactly.

Everything is a built-in column expression.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """How records of one shape become turns.

    ``fields`` maps each role to the fields whose texts, without empty ones,
    form its turn, one blank line between them.  Or ``messages`` names a list
    with the field of the role and that of the text, and ``roles`` the list's
    own names of roles.  Records are recognised by the nested fields of ``examples``.
    """

    name: str
    examples: tuple[dict, ...]
    fields: tuple[tuple[str, tuple[str, ...]], ...] = ()
    messages: tuple[str, str, str] | None = None
    roles: tuple[tuple[str, str], ...] = ()

    def turns(self, record: Column) -> Column:
        if self.messages is None:
            text = lambda f: F.nullif(F.try_variant_get(record, f"$.{f}", "string"), F.lit(""))
            return F.array(*(F.struct(F.lit(r).alias("role"), F.concat_ws("\n\n", *map(text, fs)).alias("text")) for r, fs in self.fields))
        path, role, text = self.messages
        found = F.try_variant_get(record, f"$.{path}", f"array<struct<`{role}`: string, `{text}`: string>>")

        def renamed(name: Column) -> Column:
            out = F.coalesce(name, F.lit(""))
            for own, common in self.roles:
                out = F.when(name == own, common).otherwise(out)
            return out

        return F.transform(found, lambda m: F.struct(renamed(m[role]).alias("role"), F.coalesce(m[text], F.lit("")).alias("text")))


LAYOUTS = (
    Layout("completion", ({"prompt": "", "completion": ""},), (("user", ("prompt",)), (ASSISTANT, ("completion",)))),
    Layout(
        "instruction", ({"instruction": "", "input": "", "output": ""}, {"instruction": "", "output": ""}),
        (("user", ("instruction", "input")), (ASSISTANT, ("output",))),
    ),
    Layout(
        "question", ({"system_prompt": "", "question": "", "response": ""},),
        (("system", ("system_prompt",)), ("user", ("question",)), (ASSISTANT, ("response",))),
    ),
    Layout("messages", ({"messages": [{"role": "", "content": ""}]}, {"messages": []}), messages=("messages", "role", "content")),
    Layout(
        "conversations", ({"conversations": [{"from": "", "value": ""}]}, {"conversations": []}),
        messages=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", ASSISTANT)),
    ),
)


@dataclass(frozen=True)
class Template:
    """Markers before a role, between role and text, and after a text.  All start with ``<|``."""

    start: str = "<|start|>"
    message: str = "<|message|>"
    end: str = "<|end|>\n"


def fingerprint(record: Column) -> Column:
    """A hash of the nested field paths of a variant; the types of its values don't count."""
    paths = F.regexp_replace(F.schema_of_variant(record), r"\b(?!OBJECT|ARRAY)[A-Z_]+(\(\d+, ?\d+\))?(?=[,>]|$)", "")
    return F.xxhash64(paths)


def _example(layout: Layout) -> Column:
    return F.array(*(fingerprint(F.parse_json(F.lit(json.dumps(e)))) for e in layout.examples))


def _by_layout(kind: Column, value) -> Column:
    out = F.when(F.array_contains(_example(LAYOUTS[0]), kind), value(LAYOUTS[0]))
    for layout in LAYOUTS[1:]:
        out = out.when(F.array_contains(_example(layout), kind), value(layout))
    return out


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: one more backslash between the two characters, however many there are."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def segments(turns: Column, template: Template = Template(), trained: tuple[str, ...] = (ASSISTANT,)) -> Column:
    """The parts of the formatted text in order, and whether a model is trained on them: the texts of ``trained`` roles only."""
    part = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    no = F.lit(False)

    def written(turn: Column) -> Column:
        head = F.concat(F.lit(template.start), escaped(turn["role"]), F.lit(template.message))
        return F.array(part(head, no), part(escaped(turn["text"]), turn["role"].isin(*trained)), part(F.lit(template.end), no))

    return F.flatten(F.transform(turns, written))


def joined(parts: Column) -> Column:
    """The formatted text."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def trained_texts(parts: Column) -> Column:
    """What the loss covers, as the texts were before formatting."""
    return F.transform(F.filter(parts, lambda p: p["train"]), lambda p: unescaped(p["text"]))


def read_turns(text: Column, template: Template = Template()) -> Column:
    """The turns of a formatted text."""
    literal = lambda marker: "\\Q" + marker + "\\E"

    def turn(part: Column) -> Column:
        after = F.substring_index(part, template.message, -1)
        return F.struct(
            unescaped(F.substring_index(part, template.message, 1)).alias("role"),
            unescaped(F.left(after, F.length(after) - len(template.end))).alias("text"),
        )

    parts = F.split(text, literal(template.start))
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), turn)


def format_chats(records: DataFrame, key: str, record: str = "record", template: Template = Template()) -> DataFrame:
    """Records, JSON texts of any declared layout, as formatted chats.

    Returns ``key``, ``fingerprint``, ``layout`` and ``segments``: the parts of the
    text, each with ``train``, the loss mask.  A null text or role counts as
    empty, and a conversation without turns has no segments.  Records of an
    unknown layout and those that aren't JSON keep their row, with null ``layout`` and
    ``segments``; the fingerprint shows which layouts to declare.  Repeated
    records stay, other columns are left out.  A record may hold up to 128 MB.
    """
    kinds = records.select(F.col(key), F.try_parse_json(F.col(record)).alias("_record"))
    kinds = kinds.select(F.col(key), "_record", F.when(F.col("_record").isNotNull(), fingerprint(F.col("_record"))).alias("fingerprint"))
    kind = F.col("fingerprint")
    turns = _by_layout(kind, lambda layout: layout.turns(F.col("_record")))
    known = kinds.select(F.col(key), kind, _by_layout(kind, lambda layout: F.lit(layout.name)).alias("layout"), turns.alias("_turns"))
    return known.select(F.col(key), kind, "layout", segments(F.col("_turns"), template).alias("segments"))
