"""Format conversations for training with a compiled template.

The template decides how turns are marked and which text carries loss.  Control
strings inside the texts are escaped, so no text can forge a turn, and the
escaping is reversible: :func:`read_back` returns the turns from the output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwave.llm.templates import compile_template

#: Strings that only the template may write.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = """\
{% for turn in messages %}<s>{{ turn.role | escape }}[INST]\
{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}\
{% else %}{{ turn.text | escape }}{% endif %}[/INST]</s>{% endfor %}"""

_TO_ESCAPE = re.compile(r"\\|(?=" + "|".join(map(re.escape, CONTROL)) + r").", re.DOTALL)
_TURN = re.compile(r"<s>(.*?)\[INST\](.*?)\[/INST\]</s>", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash after the first character of each control string, and double backslashes."""
    return _TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text that :data:`TEMPLATE` formatted."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss_spans`` (start and
    end of each generation block, in code points).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read.  Turns go by ``turn`` (null first); ties go by role and text, and
    repeated rows are kept.  A null role or text is empty; rows with a null
    ``conv_id`` form one conversation.  An empty table gives an empty result.  A
    conversation is one row of the result, so it must fit in memory.
    """
    texts = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    conversations = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *texts))).alias("messages"))
                     .select("conv_id", F.transform("messages", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages")))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"escape": escape})
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [run(messages=m) for m in batch.column("messages").to_pylist()]
            spans = [[{"start": a, "end": b} for a, b in found] for _, found in done]
            yield pa.record_batch([batch.column("conv_id"), pa.array([t for t, _ in done], pa.string()), pa.array(spans, spans_type)],
                                  names=["conv_id", "formatted", "loss_spans"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return conversations.mapInArrow(render, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, end: long>>")
