"""Token counts of a byte-level tokenizer without encoding whole texts."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
# How byte-level tokenizers cut a text before they merge bytes; no token crosses a cut.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

FREQUENT = 50_000
# Entries that a task counts, or a worker remembers, before it makes room.
MAX_COUNTED = 400_000
MAX_CACHED = 400_000


def frequent_pre_tokens(docs: DataFrame, limit: int = FREQUENT) -> list[str]:
    """The most frequent pre-tokens of the whole corpus, about.

    Every task counts its own texts and passes on its ``limit`` most frequent entries, so what
    is shuffled does not follow the number of words. A word that is missed only costs a later
    look into a worker's cache.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(PRE_TOKENS.findall(text))
                if len(seen) > MAX_COUNTED:
                    seen = Counter(dict(seen.most_common(MAX_COUNTED // 4)))
        top = [(t, n) for t, n in seen.most_common(limit // 5) if n > 1]
        yield pd.DataFrame(top, columns=["token", "n"])

    texts = docs.select("text").filter(F.col("text").isNotNull())
    summed = texts.mapInPandas(count, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return [r.token for r in summed.orderBy(F.desc("n"), "token").limit(limit).collect()]


class PreTokenLengths:
    """Tokens of a text as the sum over its pre-tokens: frequent ones from a table, others from a cache."""

    def __init__(self, definition: str, frequent: dict[str, int]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.frequent = frequent
        self.cache: dict[str, int] = {}
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = regex.compile("|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) or r"(?!)")

    def encode(self, pre_tokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """Strings of added tokens in the text count as one token each, as the tokenizer reads them."""
        total = 0
        for piece in self.added.split(text):
            found = PRE_TOKENS.findall(piece)
            lengths = list(map(self.frequent.get, found))
            if None in lengths:
                rare = [t for t, n in zip(found, lengths) if n is None]
                new = list({t for t in rare if t not in self.cache})
                if len(self.cache) + len(new) > MAX_CACHED:
                    self.cache.clear()
                    new = list(set(rare))
                self.cache.update(zip(new, self.encode(new)))
                total += sum(map(self.cache.__getitem__, rare))
            total += sum(filter(None, lengths))
        return total + len(self.added.findall(text))


# One table and cache per worker process and tokenizer; workers serve many tasks.
_lengths: dict[int, PreTokenLengths] = {}


def token_counter(docs: DataFrame, tokenizer_file: str) -> Callable:
    """A column function that counts the tokens of a text column; null counts as empty.

    ``docs`` gives the frequent pre-tokens. The tokenizer file is read here and sent to the
    workers, which need no file. Counts do not include begin, end or other added tokens.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    words = frequent_pre_tokens(docs)
    table = dict(zip(words, PreTokenLengths(definition, {}).encode(words))) if words else {}
    shared = docs.sparkSession.sparkContext.broadcast((definition, table))
    key = hash((definition, tuple(words)))

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _lengths:
            _lengths.clear()
            _lengths[key] = PreTokenLengths(*shared.value)
        lengths = _lengths[key]
        for batch in texts:
            yield pd.Series([lengths.count(t) if t else 0 for t in batch], dtype="int64")

    return count


def token_report(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds TOKEN_LIMIT tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counter(docs, path)("text").alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
