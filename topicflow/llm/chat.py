"""Write conversations as training text with a loss mask, assembled in Arrow buffers, and read them back."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import ship_package

# A turn is <|role|>, a line feed, the text, <|end|> and a line feed. Control marks inside texts are escaped.
OPEN, CLOSE, END = b"<|", b"|>\n", b"<|end|>\n"
ESCAPES = [("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")]
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
BYTES_AT_ONCE = 4_000_000  # scattered with one index array


def escape(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    for plain, escaped in ESCAPES:
        texts = pc.replace_substring(texts, plain, escaped)
    return texts


def unescape(text: str) -> str:
    for plain, escaped in reversed(ESCAPES):
        text = text.replace(escaped, plain)
    return text


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def assemble(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Format whole conversations: rows of conv_id, role and text, each conversation's in a row and in order.

    Each turn has five segments. Their lengths give their places in the output by a running sum, and
    one index array then copies all of them from the columns' own buffers into the output buffer.
    """
    ids = table.column("conv_id").to_numpy()
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
    if table.nbytes > 1 << 29 and len(first) > 1:  # Arrow strings of one batch share 2 GB
        middle = int(first[len(first) // 2])
        yield from assemble(table.slice(0, middle))
        yield from assemble(table.slice(middle))
        return
    roles, texts = (escape(table.column(c).combine_chunks()) for c in ("role", "text"))
    (role_data, role_at), (text_data, text_at) = _bytes_and_offsets(roles), _bytes_and_offsets(texts)
    fixed = np.frombuffer(OPEN + CLOSE + END, np.uint8)
    pool, n = np.concatenate([fixed, role_data, text_data]), table.num_rows
    source, lengths = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    source[:, 0], lengths[:, 0] = 0, len(OPEN)
    source[:, 1], lengths[:, 1] = role_at[:-1] + len(fixed), np.diff(role_at)
    source[:, 2], lengths[:, 2] = len(OPEN), len(CLOSE)
    source[:, 3], lengths[:, 3] = text_at[:-1] + len(fixed) + len(role_data), np.diff(text_at)
    source[:, 4], lengths[:, 4] = len(OPEN + CLOSE), len(END)
    source, lengths = source.ravel(), lengths.ravel()
    target = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(target[-1], np.uint8)
    k = 0
    while k < len(lengths):
        stop = max(k + 1, int(np.searchsorted(target, target[k] + BYTES_AT_ONCE, "right")) - 1)
        if stop == k + 1:  # one long segment needs no index
            out[target[k] : target[stop]] = pool[source[k] : source[k] + lengths[k]]
        else:
            index = np.repeat(source[k:stop] - target[k:stop], lengths[k:stop]) + np.arange(target[k], target[stop])
            out[target[k] : target[stop]] = pool[index]
        k = stop
    starts = target[first * 5]
    formatted = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.append(starts, target[-1]).astype(np.int32)), pa.py_buffer(out))
    learnt = np.flatnonzero(pc.equal(pc.fill_null(table.column("role").combine_chunks(), ""), "assistant").to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, learnt, "right") - 1
    spans = np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)
    begin, end = (pa.ListArray.from_arrays(pa.array(spans), pa.array(target[learnt * 5 + k] - starts[owner])) for k in (3, 4))
    counts = pa.array(np.diff(np.append(first, n)))
    yield pa.RecordBatch.from_arrays([pa.array(ids[first]), counts, formatted, begin, end], ["conv_id", "n_turns", "formatted", "loss_begin", "loss_end"])


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, formatted, loss_begin, loss_end): one text per conversation.

    ``turns`` has conv_id (a long), turn, role and text; other columns are not read. Turns are ordered by
    turn, then role and text, so ties and repeated rows have a fixed place; null turns come first. Null
    roles and texts count as empty, rows without conv_id are left out. The loss spans are the byte
    ranges of ``formatted`` that hold the assistant's texts. A conversation becomes one value, so one
    task holds it whole; tasks keep no more than one conversation and one batch of rows.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            ids = batch.column(0).to_numpy()
            changes = np.flatnonzero(np.append(held[-1].column(0)[-1].as_py() != ids[0] if held else False, ids[1:] != ids[:-1]))
            if len(changes):  # the conversation after the last change may go on in the next batch
                cut = int(changes[-1])
                yield from assemble(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield from assemble(pa.Table.from_batches(held))

    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", "role", "text")
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return rows.mapInArrow(run, "conv_id long, n_turns long, formatted string, loss_begin array<long>, loss_end array<long>")


def read_chats(chats: DataFrame) -> DataFrame:
    """(conv_id, turns, learnt, formatted_chars): roles and texts of formatted conversations, the texts under the loss mask, and the length."""
    ship_package(chats.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt, chars = [], [], []
            for row in batch.to_pylist():
                turns.append([{"role": unescape(role), "text": unescape(text)} for role, text in TURN.findall(row["formatted"])])
                data = row["formatted"].encode()
                chars.append(len(row["formatted"]))
                learnt.append([unescape(data[a:b].decode()) for a, b in zip(row["loss_begin"], row["loss_end"])])
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, kind), pa.array(learnt, pa.list_(pa.string())), pa.array(chars, pa.int64())], names)

    names = ["conv_id", "turns", "learnt", "formatted_chars"]
    rows = chats.select("conv_id", "formatted", "loss_begin", "loss_end")
    return rows.mapInArrow(run, "conv_id long, turns array<struct<role:string,text:string>>, learnt array<string>, formatted_chars long")
