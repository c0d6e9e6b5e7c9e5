"""Chat records of any known layout as one format for training, with DataFrame functions only.

The nested field names of a record, hashed, are its fingerprint; it selects a declared mapping to
canonical turns.  Turns are written between marks.  Marks inside a text are escaped so that
reading a formatted conversation gives back every text as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: How layouts call the canonical roles; other names stay as they are.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
#: Each layout: the list that holds its turns with the names of role and text, or the role of each single field, in order.
LAYOUTS = [
    {"list": "messages", "role": "role", "text": "content"},
    {"list": "conversations", "role": "from", "text": "value"},
    {"list": "turns", "role": "role", "text": "text"},
    {"fields": [("prompt", "user"), ("response", "assistant")]},
    {"fields": [("prompt", "user"), ("completion", "assistant")]},
    {"fields": [("instruction", "user"), ("output", "assistant")]},
    {"fields": [("system", "system"), ("instruction", "user"), ("output", "assistant")]},
]


def _names(layout: dict) -> list[str]:
    """The field names of a layout, outer before inner, each level in alphabetical order."""
    if "list" in layout:
        return [layout["list"], *sorted([layout["role"], layout["text"]])]
    return sorted(name for name, _ in layout["fields"])


def _outer(layout: dict) -> set[str]:
    return {layout["list"]} if "list" in layout else {name for name, _ in layout["fields"]}


#: No smaller JSON text is beyond Spark's parser.
JSON_BYTES = 8 << 20
KNOWN = sorted({name for layout in LAYOUTS for name in _names(layout)})


def fingerprint(record: Column) -> Column:
    """Hash of the nested names of a variant's fields, in order; names of no layout are passed over."""
    names = F.regexp_extract_all(F.schema_of_variant(record), F.lit(r"([A-Za-z_0-9]+)(?=: )"), 1)
    return F.xxhash64(F.array_join(F.filter(names, lambda x: x.isin(KNOWN)), "."))


def typed_fingerprint(record: Column, kind: T.StructType) -> Column:
    """The same hash for a struct of type ``kind``, whose null fields count as absent."""
    present = []
    for field in sorted(kind.fields, key=lambda f: f.name):
        inner = field.dataType.elementType.names if isinstance(field.dataType, T.ArrayType) else []
        if field.name in KNOWN:
            path = ".".join([field.name, *sorted(name for name in inner if name in KNOWN)])
            present.append(F.when(record[field.name].isNotNull(), path))
    return F.xxhash64(F.concat_ws(".", *present))


def _turn(role: Column, text: Column) -> Column:
    canonical = F.coalesce(*(F.when(role == name, F.lit(to)) for name, to in ROLES.items()), role, F.lit(""))
    return F.struct(canonical.alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(layout: dict, get) -> Column:
    """The turns of a layout; ``get`` gives a field of the record by name and type."""
    if "list" in layout:
        kind = f"array<struct<`{layout['role']}`: string, `{layout['text']}`: string>>"
        return F.transform(get(layout["list"], kind), lambda x: _turn(x[layout["role"]], x[layout["text"]]))
    return F.array(*(_turn(F.lit(role), get(name, "string")) for name, role in layout["fields"]))


def canonical_turns(records: DataFrame, column: str = "record") -> DataFrame:
    """Add ``turns``, an array of ``role`` and ``text``, read from the chat records in ``column``.

    Records are structs, whose null fields count as absent, or JSON texts.  A null role or text
    becomes an empty one.  Records that are no JSON or fit no layout get null turns; an empty list
    of turns stays empty.  Structs may be of any length; a JSON text too large for Spark's parser
    raises an error, so that none is lost.  A column named ``turns`` is replaced.
    """
    source, kind = F.col(column), records.schema[column].dataType
    if isinstance(kind, T.StructType):
        layouts = [x for x in LAYOUTS if _outer(x) <= set(kind.names)]
        prints, get = typed_fingerprint(source, kind), lambda name, _: source[name]
    else:
        layouts, parsed = LAYOUTS, F.try_parse_json(source)
        too_large = parsed.isNull() & (F.octet_length(source) > JSON_BYTES)
        record = F.when(too_large, F.raise_error(F.lit("a chat record is too large for the JSON parser; pass it as a struct")).cast("variant")).otherwise(parsed)
        prints, get = fingerprint(record), lambda name, kind: F.variant_get(record, f"$.{name}", kind)
    choice = F.lit(None)
    for layout in reversed(layouts):
        choice = F.when(prints == F.xxhash64(F.lit(".".join(_names(layout)))), _mapped(layout, get)).otherwise(choice)
    return records.withColumn("turns", choice)


def escape(text: Column) -> Column:
    """``text`` without any mark: backslashes are doubled, and one is put inside each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_turns(conversations: DataFrame) -> DataFrame:
    """Add ``spans``, the formatted conversation cut into ``text`` and ``loss``, and ``formatted``, all of it.

    ``loss`` is true for assistant texts, which training is to learn, and false for everything
    else, marks included.  Null turns give nulls, no turns an empty text.
    """
    def spans(turn):
        head = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT))
        return F.array(F.struct(head.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(turn["text"]).alias("text"), (turn["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))

    return (conversations.withColumn("spans", F.flatten(F.transform("turns", spans)))
            .withColumn("formatted", F.array_join(F.transform("spans", lambda x: x["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as they were."""
    def turn(part):
        halves = F.split(part, r"<\|text\|>", 2)
        return F.struct(unescape(F.substring(halves[0], len(TURN) + 1, 2**31 - 1)).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|end\|>"), lambda x: x != ""), turn)


def read_loss(spans: Column) -> Column:
    """All text that training is to learn, as it was, in order."""
    return F.array_join(F.transform(F.filter(spans, lambda x: x["loss"]), lambda x: unescape(x["text"])), "")


def formatted_digests(records: DataFrame) -> DataFrame:
    """Format chat records (``conv_id``, ``record``) and describe what can be read back from the result.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``.  Records of no known layout have no turns.
    """
    done = format_turns(canonical_turns(records)).select(
        "conv_id", F.coalesce("formatted", F.lit("")).alias("formatted"), F.coalesce(read_loss(F.col("spans")), F.lit("")).alias("learnt"))
    turns = done.withColumn("turns", read_turns(F.col("formatted")))
    whole = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
