"""Counts tokens, encoding each distinct text once for each version of a tokenizer.

A cache, a folder of Parquet files, keeps counts under two digests: that of the
tokenizer's file and library, and that of the text. Only texts without a count are
encoded, one of each set of equal ones, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hothouse.llm.arrow import map_texts
from hothouse.session import new_work_dir

CACHE = "tokenizer binary, content binary, n_tokens long"
#: The piece tokenizer writes blanks as this letter, so that texts may hold either.
BLANK = "▁"


class Tokenizer(NamedTuple):
    """A tokenizer's file: ``.model`` for the library sentencepiece, ``.json`` for tokenizers."""

    data: bytes
    pieces: bool

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        with open(path, "rb") as file:
            return cls(file.read(), path.endswith(".model"))

    def version(self) -> bytes:
        library = sentencepiece if self.pieces else tokenizers
        return hashlib.sha256(f"{library.__name__} {library.__version__} ".encode() + self.data).digest()

    def counter(self) -> Callable[[str], int]:
        """Counts the tokens of a text, without begin, end or other added ones, whole whatever its length."""
        if self.pieces:
            own = sentencepiece.SentencePieceProcessor(model_proto=self.data)
            return lambda text: len(own.encode(text, add_bos=False, add_eos=False))
        own = tokenizers.Tokenizer.from_str(self.data.decode())
        own.no_truncation()
        own.no_padding()
        return lambda text: len(own.encode(text, add_special_tokens=False))

    def normalised(self, text: Column) -> Column:
        """Texts that are equal in this form have equal tokens. Null counts as empty."""
        text = F.coalesce(text.cast("string"), F.lit(""))
        own = self.counter() if self.pieces else None
        same = own is not None and own(f"a{BLANK}b {BLANK}") == own("a b  ")
        return F.translate(text, BLANK, " ") if same else text


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``doc``, ``n_bytes`` and ``n_tokens`` for each row of ``docs``; ``cache``: a folder on shared storage, made if missing.

    Counts become visible together once all are written. A run that is stopped
    before adds nothing, and two runs at once may add a count twice, which does
    no harm. Null and empty texts have no tokens.
    """
    spark, version = docs.sparkSession, tokenizer.version()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == F.lit(version))
        return stored.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    source = docs.select(F.struct(*[docs[f"`{c}`"] for c in (docs.columns if keep is None else keep)]).alias("doc"),
                         tokenizer.normalised(docs[f"`{text}`"]).alias("text"),
                         F.coalesce(F.octet_length(docs[f"`{text}`"].cast("string")), F.lit(0)).cast("long").alias("n_bytes"))
    source = source.withColumn("content", F.unhex(F.sha2("text", 256)))
    # Equal texts become one before they are shuffled; the cache comes to where they then are.
    misses = source.groupBy("content").agg(F.first("text").alias("text")).join(known(), "content", "left_anti")
    shared = spark.sparkContext.broadcast(tokenizer)

    def prepare():
        count = shared.value.counter()
        return lambda texts: [[count(x.as_py()) for x in texts]]

    encoded = map_texts(misses, prepare, "n_tokens long", keep=["content"])
    encoded.select(F.lit(version).alias("tokenizer"), "doc.content", "n_tokens").write.mode("append").parquet(cache)
    return source.select("doc", "n_bytes", "content").join(known(), "content").select("doc", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer: str | None = None, cache: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Tokens of all ``documents`` and whether they exceed ``limit``.

    ``tokenizer`` defaults to the pieces file in the environment's TOKENIZER_DIR,
    ``cache`` to a new folder; name a lasting one to encode only what is new.
    """
    own = Tokenizer.load(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    counted = count_tokens(docs, own, cache or f"{new_work_dir(spark, 'llm')}/token_counts", keep=["doc_id"])
    return counted.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
