"""Test document generators. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "count row size start position bucket token tokens words spans n_words n_shingles component_id"
    " digest lines scope host path rule verdict symbols taken target source_key p toxic shard code"
    " score rank place slot json faults contaminated _block _slice a.b x`y"
).split()


def create_df(spark, rows, schema):
    """Create a DataFrame from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def add_conflicting_columns(df):
    """Add dummy columns to expose name collisions and quoting bugs in the operators."""
    names = [name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns]
    return df.select("*", *(lit("in the way").alias(name) for name in names))


def documents(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, "doc_id bigint, text string"))


def deduplicate_by_id(rows):
    """Map each non-null ID to its value, keeping the maximum value for duplicate IDs."""
    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1]))
    return {row[0]: row[1] for row in sorted_rows if row[0] is not None}


def generate_words(rng, n_words, vocabulary=5_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def generate_edge_case_documents(seed=1, long_words=30_000):
    """Generate duplicates, near-duplicate clusters and chains, shared passages and edge-case rows."""
    rng = random.Random(seed)
    passages = [generate_words(rng, n) for n in (5, 12, 13, 14, 60)]
    word_lists = [
        generate_words(rng, rng.randrange(40))
        + rng.choice(passages)
        + generate_words(rng, rng.randrange(10))
        for _ in range(60)
    ]
    cluster_doc, chain_doc, long_doc = (
        generate_words(rng, 90),
        generate_words(rng, 70),
        generate_words(rng, long_words),
    )
    word_lists += [
        apply_random_edits(rng, cluster_doc, rng.randrange(6)) for _ in range(70)
    ]
    word_lists += [[*passages[-1], f"page{n}"] for n in range(15)]
    word_lists += [
        chain_doc := apply_random_edits(rng, chain_doc, 1) for _ in range(25)
    ]
    word_lists += [
        generate_words(rng, rng.randrange(30), vocabulary=2) for _ in range(20)
    ]
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 40),
        ["la"] * 300,
        ["la"] * 20,
        passages[2] * 3,
    ]
    texts = [
        rng.choice([" ", " ", "\n", "\t \r", "\x0b\x0c"]).join(words)
        for words in word_lists
    ]
    texts += [None, None, "", " \n ", "One two", " one  TWO\n", "one", "one two three"]
    texts += ["Éa b", "éa b", "a\u00a0b", "a b", "a\x1cb\x00"]
    texts += ["日本語 の 文 😀 " * 9, texts[0].upper()]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rows = list(zip(rng.sample(ids, len(ids)), texts, strict=True))
    return [
        *rows,
        rows[3],
        (rows[4][0], "another text"),
        (rows[5][0], None),
        (None, texts[6]),
    ]
