"""Chat formatting of records in many layouts.

Records are JSON. The nested field paths of a record, hashed, are its
fingerprint; each known fingerprint selects a mapping that says where the
turns are. Adding a layout means adding a mapping, not code. The turns are
written with markers for role, text and end; control strings inside texts,
of this template and of other common ones, are escaped, so no text can open or
close a turn, and every text can be read back as it was. The loss mask covers
the texts of the assistant.

Records of an unknown layout keep a row with null turns. Null roles and texts
count as empty. A record without turns formats to an empty string. Texts may have any
length: records beyond the limits of variants are read by an outline and plain fields.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.expressions import let

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
ESCAPE = "␛"
# Openings of control strings; the escape sign goes behind their first character.
CONTROL = r"<(?=\||/?s>)|\[(?=/?INST\])"
ASSISTANT = "assistant"
TURNS = "array<struct<role:string,text:string>>"
# Variants hold texts of up to 20 million characters; longer records take the other way.
LONG_RECORD = 10_000_000
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Fields:
    """A layout with one field per turn: pairs of role and field, in order."""

    turns: tuple[tuple[str, str], ...]

    def example(self) -> str:
        return "{" + ",".join(f'"{f}":""' for _, f in self.turns) + "}"

    def extract(self, record: Column) -> Column:
        return self._turns(lambda field: F.variant_get(record, f"$.{field}", "string"))

    def extract_long(self, fields: Column) -> Column:
        return self._turns(lambda field: fields[field])

    def _turns(self, text) -> Column:
        return F.array(*(F.struct(F.lit(role).alias("role"), text(field).alias("text")) for role, field in self.turns))


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages; ``roles`` renames roles."""

    items: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()

    def example(self) -> str:
        return f'{{"{self.items}":[{{"{self.role}":"","{self.text}":""}}]}}'

    def extract(self, record: Column) -> Column:
        return self._turns(F.variant_get(record, f"$.{self.items}", self._type()))

    def extract_long(self, fields: Column) -> Column:
        return self._turns(F.from_json(fields[self.items], self._type(), ANY_LENGTH))

    def _type(self) -> str:
        return f"array<struct<`{self.role}`:string,`{self.text}`:string>>"

    def _turns(self, items: Column) -> Column:
        def canonical(role):
            out = role
            for theirs, ours in self.roles:
                out = F.when(role == theirs, ours).otherwise(out)
            return out

        return F.transform(items, lambda m: F.struct(canonical(m[self.role]).alias("role"), m[self.text].alias("text")))


LAYOUTS = (
    Fields((("user", "prompt"), (ASSISTANT, "response"))),
    Fields((("system", "instruction"), ("user", "input"), (ASSISTANT, "output"))),
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value", (("human", "user"), ("gpt", ASSISTANT))),
)


def fingerprint(record: Column) -> Column:
    """Hash of the nested field paths of a variant; types of single values do not matter."""
    paths = F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)\w+(\(\d+, ?\d+\))?", "")
    return F.sha2(paths, 256)


def outline(fields: Column) -> Column:
    """A record with the field paths of ``fields`` (its fields as text) and short values."""
    def short(_, value):
        messages = F.from_json(value, "array<map<string,string>>", ANY_LENGTH)
        empty = F.transform(messages, lambda m: F.transform_values(m, lambda k, v: F.lit("")))
        return F.when(value.startswith("["), F.to_json(empty)).otherwise('""')

    entries = F.transform(F.map_entries(F.transform_values(fields, short)), lambda e: F.concat(
        F.lit('"'), e["key"], F.lit('":'), F.coalesce(e["value"], F.lit('""'))))
    return F.try_parse_json(F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")))


def turns_of(record: Column, names: Mapping[str, Fields | Messages]) -> Column:
    """The canonical turns of a JSON record, by the mapping that its fingerprint selects."""
    def by_layout(source, extract):
        def choose(mark):
            out = F.lit(None).cast(TURNS)
            for known, layout in names.items():
                out = F.when(mark == known, extract(layout)(source).cast(TURNS)).otherwise(out)
            return out
        return choose

    usual = let(F.try_parse_json(record), lambda v: let(fingerprint(v), by_layout(v, lambda x: x.extract)))
    long = let(F.from_json(record, "map<string,string>", ANY_LENGTH),
               lambda m: let(fingerprint(outline(m)), by_layout(m, lambda x: x.extract_long)))
    return F.when(F.length(record) > LONG_RECORD, long).otherwise(usual)


def escape(text: Column) -> Column:
    marked = F.replace(F.coalesce(text, F.lit("")), F.lit(ESCAPE), F.lit(f"{ESCAPE}e"))
    return F.regexp_replace(marked, f"({CONTROL})", f"$1{ESCAPE}")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, f"{ESCAPE}(?!e)", ""), F.lit(f"{ESCAPE}e"), F.lit(ESCAPE))


def format_chats(records: DataFrame, record_col: str = "record", layouts=LAYOUTS) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (start and end of assistant texts, in code points)."""
    spark = records.sparkSession
    examples = spark.createDataFrame([(i, x.example()) for i, x in enumerate(layouts)], "i int, record string")
    marks = examples.select("i", fingerprint(F.parse_json("record")).alias("mark")).collect()
    names = {r["mark"]: layouts[r["i"]] for r in marks}

    def written(turns):
        return F.transform(turns, lambda t: F.struct(
            F.concat(F.lit(ROLE), escape(t["role"]), F.lit(TEXT)).alias("head"), escape(t["text"]).alias("text"),
            F.coalesce(t["role"] == ASSISTANT, F.lit(False)).alias("loss")))

    def add_span(state, t):
        start = state["at"] + F.length(t["head"])
        end = start + F.length(t["text"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["loss"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    rows = records.withColumn("_turns", written(turns_of(F.col(record_col), names)))
    return rows.withColumns({
        "formatted": F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), ""),
        "loss_spans": F.aggregate("_turns", empty, add_span, lambda s: s["spans"]),
    }).drop("_turns")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted chat, with roles and texts as they were."""
    def turn(part):
        role, text = F.substring_index(part, TEXT, 1), F.substring_index(part, TEXT, -1)
        return F.struct(unescape(F.substring(role, len(ROLE) + 1, 2**31 - 1)).alias("role"), unescape(text).alias("text"))

    parts = F.split(formatted, r"\Q" + END + r"\E")
    return F.transform(F.filter(parts, lambda p: p != ""), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """Everything under the loss mask, as it was, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
