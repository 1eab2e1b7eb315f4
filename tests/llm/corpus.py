"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from coldshelf.llm.tokens import resolve_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh sh".split(),
    "de": "sch ein ung ver ach lich heit ge be ä ö ü ß au ei pf".split(),
    "es": "ción os as ñ ll rr ue ie ado mente í ó ja bo ci ez".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\u00a0\u3000 ",
    "x",
    "12345 67890 !!!",
    "It's THEY'RE we'll 'd ''s  'll\n'tis don't.'s I'M",
    "nul\x00byte \x1c\x1f\x85 and\u200bzero width\ufeff",
    "İstanbul ΣΊΣΥΦΟΣ Straße ǅ J\u030c e\u0301 E\u0301 <\u0338 ﬁ Ⅷ ½ ٣",
    "日本語のテキスト、そして한국어 🙂👩\u200d👩\u200d👧 \U0010ffff",
    "before <|endoftext|> after  <|endoftext|><|startoftext|>x <|ENDOFTEXT|> <|endof",
    "text|> trailing blanks   ",
    "a" * 5000,
    "=" * 700 + " " * 300 + "\n" * 200,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "start end length piece offset sequence_id ids score rank row row_key node group path span data"
    " shard kept removed class_id count target rare block tile part number digest sketch rejected"
).split()


def generate_text(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, duplicate rows, and duplicate, null and extreme ids."""
    rows = [(3 * n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (100, generate_text(1, 30_000)),
        *[(101, generate_text(2, 40))] * 3,
        (101, generate_text(3, 40)),
    ]
    rows += [
        (None, generate_text(4, 30)),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]
    random.Random(0).shuffle(rows)
    return rows


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = ""
) -> DataFrame:
    """Build a DataFrame (``doc_id`` and ``text`` by default) and add all conflicting columns."""
    docs_df = spark.createDataFrame(list(rows), schema or "doc_id long, text string")
    extra_cols = [
        name
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
        if name not in docs_df.columns
    ]
    return docs_df.select("*", *(lit("extra").alias(name) for name in extra_cols))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids
