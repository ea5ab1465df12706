"""Small test corpora. All texts, URLs and notices are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "own",
    "found",
    "salt",
    "text_hash",
    "line",
    "host",
    "rank",
    "item",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "ÄRGER ärger İstanbul ΟΔΟΣ straße",
    "no break  and  wide 　 spaces\x85 here\x1c too",
    "é e ́ combining, 你好，世界 🙂🙂 emoji",
    "it's  they'LL 'tis  x,y.z 3.14 a...b ,.",
    "tokens<|endoftext|>in  <|endoftext|> a <|startoftext|> text <|ENDOFTEXT|>",
    "nul\0byte and windows\r\nline ends\r\n",
    "aaaaaaaaaaaaaaaaa !!!!!!!!! abababababab   ",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random words. Use different seeds for texts that should share no passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def awkward() -> list[tuple]:
    """Build a corpus with edge-case texts, null ids, and duplicate ids, texts, lines and passages."""
    article = generate_text(1, 400)
    footer = "Follow us for more stories."
    passage = generate_text(2, 60)
    rows = [(100 + n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (200 + n, f"{generate_text(10 + n, 40)}\n{footer}\n\nshort", "blog")
        for n in range(12)
    ]
    rows += [
        (
            300 + n,
            f"{generate_text(30 + n, 9)} {passage}\n{generate_text(40 + n, 9)}",
            None,
        )
        for n in range(3)
    ]
    rows += [(400 + n, article, "news") for n in range(4)]
    return [
        *rows,
        (220, f"  {footer.upper()}\t\r\n{generate_text(50, 17)}\n{footer}", "blog"),
        (410, article.replace("w", "W", 1) + " coda", "news"),
        (-(2**63), generate_text(3, 30), "news"),
        (2**63 - 1, f"{generate_text(4, 30_000)}\n{passage}", "news"),
        (400, article, "news"),
        (201, f"{footer}\n{generate_text(5, 25)} {passage}", "blog"),
        (None, f"{article}\n{footer}", "blog"),
        (None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``INTERNAL_COLUMN_NAMES``, with the column name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES])


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect ``columns`` as a multiset of tuples, ignoring order but counting duplicates."""
    return Counter(map(tuple, df.select(*columns).collect()))
