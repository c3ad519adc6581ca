"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from skerry.llm.corpus import SCHEMAS, tokenizer_path
from tests.support import sample_dir, table

Records = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    anchor base_failed component_id copy count counts data doc doc_tokens end excerpt features file fingerprint hash
    held_out ids k kept key keys label labels length n n_words node offset piece root row score sequence_id shard size
    slot spans start verdict votes words _metadata
    """.split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu pla tre".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    separators = [" "] * 17 + [", ", ". ", ".\n"]
    return (
        "".join(
            generate_word() + rng.choice(separators) for _ in range(num_words)
        ).rstrip(" ,.\n")
        + "."
    )


EDGE_CASE_RECORDS: Records = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (None, generate_text(1, 90)),
    (None, generate_text(2, 90)),
    (None, None),
    (4, generate_text(3, 90)),
    (4, generate_text(3, 90)),
    (5, generate_text(4, 90)),
    (5, generate_text(5, 90)),
    (-6, "Ünï ÇODE K İ ß 漢字 😀 a b \x00 \x1c é <|endoftext|>"),
    (2**62, "word"),
    (7, generate_text(6, 50_000)),
    (8, "x" * 20_000),
]


def make_corpus(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) records, adding metadata that includes nulls."""
    metadata = [("en", "web"), ("fr", None), (None, "web")]
    rows = [
        (*record, *metadata[n % 3], len(record[1]) if record[1] else None)
        for n, record in enumerate(records)
    ]
    return table(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones, plus a non-comparable map column with a dotted name."""
    return df.withColumns(
        {
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")),
            "a.b": create_map(lit(1), lit(2)),
        }
    )


def make_edge_case_corpus(
    spark: SparkSession, extra_records: Records = ()
) -> DataFrame:
    """Build a corpus from ``EDGE_CASE_RECORDS`` and ``extra_records``, with conflicting columns added."""
    return with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_RECORDS, *extra_records])
    )


def load_sample_records(
    table_name: str = "documents",
    columns: tuple = ("doc_id", "text"),
    scale: str = "sf0.01",
) -> list[tuple]:
    """Load the given columns of a sample table as tuples."""
    arrow_table = pq.read_table(
        f"{sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(record.values()) for record in arrow_table.to_pylist()]


def make_reference_tokenizer(name: str) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text in one call, without optimizations."""
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_apply_edits(text: str, edits: Iterable[tuple[int, int, str]]) -> str:
    """Apply (start, end, replacement) edits to a text."""
    segments, cursor = [], 0
    for start, end, replacement in sorted(set(edits)):
        start = max(start, cursor)
        segments += [text[cursor:start], replacement]
        cursor = max(end, start)
    return "".join(segments) + text[cursor:]
