"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from casemill.session import session_settings
from casemill.sources.tables import create_small_df

Doc = tuple[int | None, str | None]

# Syllables for three synthetic languages, plus a fourth that is never used for training.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ra ri".split(),
    "bb": "sch ver ung lich ber ge st ei zu üb".split(),
    "cc": "ло ми на пре сто ва ре ки ду же".split(),
    "unseen": "xq wyf pj qy fx jw yp".split(),
}

# Column names that the operators use internally.
CLASHING_NAMES = """row text_hash length start offset ids words lines lost count key node size digest component
    held_out score rank n_tokens sequence_id fingerprint place draw entry _piece _right_doc_id odd.name""".split()


def prose(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


EDGE_CASE_DOCS: list[Doc] = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "one  two\tTHREE"),
    (
        6,
        "Ünï İstanbul ΟΔΟΣ e\u0301 \u0301a 😀😀 no\u00a0break\u2003here \x00 \x1c it's 12,5 <|endoftext|>!",
    ),
    (7, prose("repeated", 40)),
    (7, prose("repeated", 40)),
    (7, prose("same id", 30)),
    (None, prose("no id", 25)),
    (None, None),
    (-3, prose("repeated", 40).upper()),
    (2**62 + 1, prose("long", 30_000)),
    (2**62 + 2, "w" * 5_000),
]


def make_docs_df(
    spark: SparkSession, docs: Iterable[Doc], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame with extra columns that collide with the operators' internal names."""
    df = create_small_df(spark, docs, "doc_id bigint, text string").repartition(
        num_partitions
    )
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def without_broadcasts(spark: SparkSession):
    return session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


@cache
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file)))


def token_ids(
    text: str | None, file: str = "word_bpe_49k.json", end_id: int = 2
) -> list[int]:
    """Encode the full text in a single tokenizer call and return its token IDs followed by ``end_id``."""
    return [*_tokenizer(file).encode(text or "", add_special_tokens=False).ids, end_id]
