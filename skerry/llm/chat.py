"""Token-level chat formatting that converts conversations to token ids with a loss mask.

The formatted string is never tokenized. Each text is escaped and encoded separately, so no token crosses a turn
boundary and no text can inject a special token. Prefix sums of the segment lengths give the positions of the special
token ids, and a prefix sum over the boundaries of the trained segments gives the loss mask.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat,
    length,
    lit,
    octet_length,
    transform,
)

from skerry.llm.batches import Batches, map_batches, run_bounds, sizes_to_offsets
from skerry.llm.chat_template import ChatTemplate, ChatVocabulary, load_vocabulary
from skerry.llm.conversations import (
    BLOCK_TURNS,
    compute_ordered_digests,
    normalize_turns,
    group_turns_into_blocks,
)

INSTRUCT_TEMPLATE = ChatTemplate()
BLOCK_COLUMNS = ["conv_id", "block", "n_blocks"]
# Approximate number of text bytes or tokens that a task processes at a time.
CHUNK_SIZE = 2**20
# Segments of a turn. Only the first turn has BEGINNING, and only roles not in ``template.marks`` have NAME and NAME_END.
BEGINNING, OPENING, NAME, NAME_END, TEXT, CLOSING = SEGMENTS = range(6)
NO_SPECIAL_TOKEN = -1

Conversion = Callable[
    [pa.RecordBatch, ChatTemplate, ChatVocabulary], dict[str, pa.Array]
]


def _get_special_token_ids(
    role: str, template: ChatTemplate, vocabulary: ChatVocabulary
) -> list[int]:
    """Return the special token id for each segment of a turn, or ``NO_SPECIAL_TOKEN`` where there is none."""
    if role in template.marks:
        special_tokens = dict(
            zip((OPENING, CLOSING), template.marks[role], strict=True)
        )
    else:
        special_tokens = dict(
            zip((OPENING, NAME_END, CLOSING), template.other_marks, strict=True)
        )
    return [
        vocabulary.reserved.get(special_tokens.get(segment), NO_SPECIAL_TOKEN)
        for segment in SEGMENTS
    ]


def _encode_blocks(
    blocks: pa.RecordBatch, template: ChatTemplate, vocabulary: ChatVocabulary
) -> dict[str, pa.Array]:
    turns = blocks["turns"].flatten()
    turn_offsets = sizes_to_offsets(blocks["turns"].value_lengths().to_numpy())
    roles = turns.field("role").dictionary_encode()
    role_names = roles.dictionary.to_pylist()
    role_indices = roles.indices.to_numpy()
    role_tokens = [
        vocabulary.encode("" if name in template.marks else template.escape(name))
        for name in role_names
    ]
    text_tokens = (
        vocabulary.encode(template.escape(text))
        for text in turns.field("text").to_pylist()
    )
    encoded = [
        segment
        for i, tokens in zip(role_indices, text_tokens, strict=True)
        for segment in (role_tokens[i], tokens)
    ]

    special_ids = np.array(
        [_get_special_token_ids(name, template, vocabulary) for name in role_names]
    )[role_indices]
    special_ids[turn_offsets[:-1][blocks["block"].to_numpy() == 0], BEGINNING] = (
        vocabulary.reserved[template.begin]
    )
    lengths = (special_ids != NO_SPECIAL_TOKEN).astype(np.int64)
    lengths[:, [NAME, TEXT]] = np.fromiter(map(len, encoded), np.int64).reshape(-1, 2)
    offsets = sizes_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    ids = np.full(offsets[-1], NO_SPECIAL_TOKEN, np.int32)
    ids[starts[special_ids != NO_SPECIAL_TOKEN]] = special_ids[
        special_ids != NO_SPECIAL_TOKEN
    ]
    ids[ids == NO_SPECIAL_TOKEN] = np.concatenate(encoded)
    is_trained = np.array([name in template.trained_roles for name in role_names])[
        role_indices
    ]
    mask_deltas = np.zeros(len(ids) + 1, np.int8)
    mask_deltas[starts[is_trained, TEXT]] += 1
    mask_deltas[starts[is_trained, CLOSING] + template.train_closing_mark] -= 1
    bounds = offsets[turn_offsets * len(SEGMENTS)]
    mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0
    return {
        "input_ids": pa.ListArray.from_arrays(bounds, ids),
        "loss_mask": pa.ListArray.from_arrays(bounds, mask),
    }


def _decode_ids(
    ids: np.ndarray, bounds: np.ndarray, vocabulary: ChatVocabulary
) -> pa.Array:
    """Decode the token ids between each pair of consecutive bounds into a string."""
    tokens = pa.LargeListArray.from_arrays(bounds, vocabulary.spellings.take(ids))
    return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(
        pa.large_string()
    )


def _decode_blocks(
    blocks: pa.RecordBatch, template: ChatTemplate, vocabulary: ChatVocabulary
) -> dict[str, pa.Array]:
    ids, mask = (
        blocks[name].flatten().to_numpy(zero_copy_only=False)
        for name in ("input_ids", "loss_mask")
    )
    bounds = sizes_to_offsets(blocks["input_ids"].value_lengths().to_numpy())
    special_idx = np.flatnonzero(ids >= vocabulary.first_reserved)
    segments = _decode_ids(
        ids,
        np.append(np.column_stack([special_idx, special_idx + 1]), len(ids)),
        vocabulary,
    )
    decoded = segments.to_pylist()
    special_tokens = decoded[::2]
    texts = list(map(template.unescape, decoded[1::2]))

    role_by_token = {opening: role for role, (opening, _) in template.marks.items()}
    turn_starts = [
        i
        for i, token in enumerate(special_tokens)
        if token in role_by_token or token == template.other_marks[0]
    ]
    turns = [
        (
            (role_by_token[special_tokens[i]], texts[i])
            if special_tokens[i] in role_by_token
            else (texts[i], texts[i + 1])
        )
        for i in turn_starts
    ]
    turns = pa.array(turns, pa.struct([("role", pa.string()), ("text", pa.string())]))
    loss_texts = _decode_ids(
        ids[mask], sizes_to_offsets(mask)[bounds], vocabulary
    ).to_pylist()
    segments_by_block = pa.LargeListArray.from_arrays(
        2 * np.searchsorted(special_idx, bounds), segments
    )
    return {
        "formatted": pc.binary_join(
            segments_by_block, pa.scalar("", pa.large_string())
        ).cast(pa.string()),
        "turns": pa.ListArray.from_arrays(
            np.searchsorted(special_idx[turn_starts], bounds), turns
        ),
        "loss_text": pa.array(map(template.unescape, loss_texts), pa.string()),
    }


def _convert_batches(
    batches: Batches, convert: Conversion, template: ChatTemplate, path: str
) -> Batches:
    vocabulary = load_vocabulary(path, template.controls)
    for batch in batches:
        for start, end in pairwise(
            run_bounds(sizes_to_offsets(batch["size"].to_numpy())[:-1] // CHUNK_SIZE)
        ):
            chunk = batch.slice(start, end - start)
            yield pa.record_batch(
                {name: chunk[name] for name in BLOCK_COLUMNS}
                | convert(chunk, template, vocabulary)
            )


def _convert_blocks(
    blocks: DataFrame, size: Column, output_ddl: str, **kwargs
) -> DataFrame:
    schema = (
        f"{blocks.select(*BLOCK_COLUMNS).schema.toNullable().toDDL()}, {output_ddl}"
    )
    return map_batches(
        blocks.withColumn("size", size), partial(_convert_batches, **kwargs), schema
    )


def format_chats(
    turns_df: DataFrame,
    vocabulary_path: str,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Encode rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``input_ids`` and ``loss_mask`` per conversation.

    The vocabulary is a byte-level ``.tiktoken`` file that must exist at the same path on the executors; the template's
    ``controls`` are assigned the ids after its last token. A conversation with more than ``block_turns`` turns is split
    into ``n_blocks`` rows; concatenate them in ``block`` order to get the full sequence. Texts are shuffled once.

    A null role or text is treated as empty, and text is never truncated. Turns are ordered by ``turn``, nulls first,
    with ties broken by role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form a
    single conversation. Other columns are dropped, and empty input returns no rows.
    """
    size = aggregate(
        "turns.text",
        lit(0).cast("long"),
        lambda acc, text: acc + octet_length(text) + 1,
    )
    output_ddl = "input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
    blocks = group_turns_into_blocks(normalize_turns(turns_df), block_turns)
    return _convert_blocks(
        blocks,
        size,
        output_ddl,
        convert=_encode_blocks,
        template=template,
        path=vocabulary_path,
    )


def decode_chats(
    formatted_df: DataFrame,
    vocabulary_path: str,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
) -> DataFrame:
    """Decode each row's token ids and loss mask into ``formatted``, ``turns`` and ``loss_text`` columns.

    ``turns`` and ``loss_text`` are unescaped.
    """
    output_ddl = "formatted STRING, turns ARRAY<STRUCT<role: STRING, text: STRING>>, loss_text STRING"
    blocks = formatted_df.select(*BLOCK_COLUMNS, "input_ids", "loss_mask")
    return _convert_blocks(
        blocks,
        F.size("input_ids"),
        output_ddl,
        convert=_decode_blocks,
        template=template,
        path=vocabulary_path,
    )


def compute_chat_digests(decoded_df: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests of each conversation from ``decode_chats``, for validation against the source.

    ``turns_sha256`` covers the role and text of every turn, each followed by a newline.
    """
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    hash_inputs = {
        "turns_sha256": array_join(lines, ""),
        "loss_sha256": col("loss_text"),
    }
    sizes = {
        "n_turns": F.size("turns"),
        "loss_chars": length("loss_text"),
        "formatted_chars": length("formatted"),
    }
    blocks = decoded_df.withColumns(
        hash_inputs | {name: size.cast("long") for name, size in sizes.items()}
    )
    digests_df = compute_ordered_digests(
        blocks,
        "conv_id",
        "block",
        list(hash_inputs),
        list(sizes),
        alone=col("n_blocks") == 1,
    )
    return digests_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
