"""Token counts: an exact histogram of encoded lengths that answers every context limit.

Documents are counted by length once.  Suffix sums over the histogram then tell,
for a context limit at each length that occurs, how many documents fit, how many
tokens there are in all, and how many remain if longer documents are cut off.

Defined cases: null and empty texts have length 0; text that spells a special
token is ordinary text; repeated rows count each.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bookwright.llm.tables import corpus_table, stored
from bookwright.llm.words import long_texts

RANK_FILE = "byte_bpe_50k.tiktoken"
#: How the encoding splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length and more is encoded by itself: splitting it needs too much memory.
LONG_SPACE = 1000
SPACE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)
#: Histogram lengths summed together before the blocks are; keeps every window small.
BLOCK = 1024


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Tokenizer:
    """Counts tokens of whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = tiktoken.Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def count(self, text: str) -> int:
        """Tokens of a text.

        The split ends at white space, and takes all of a run but its last character, which
        belongs to what follows, as one part.  So long runs can be taken out without changing a token.
        """
        total = at = 0
        for run in SPACE_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += len(self.split.encode_ordinary(text[at:run.start()]))
            total += len(self.whole.encode_ordinary(text[run.start():end]))
            at = end
        return total + len(self.split.encode_ordinary(text[at:]))


def encoded_lengths(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """doc_id and the number of tokens of each document."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks)
        for batch in batches:
            lengths = [tokenizer.count(t) for t in long_texts(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(lengths, pa.int64())})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(count, "doc_id long, n_tokens long"))


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per occurring length, taken as a context limit.

    documents: with exactly this length; documents_longer: that do not fit;
    share_fitting: the quantile of this length; tokens_longer: tokens of documents
    that do not fit; total_tokens: of all documents; truncated_tokens: what is
    left of them when every document is cut to the limit.
    """
    # Stored, as it is used twice and takes the whole tokenisation.
    histogram = (stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")), "length-histogram")
                 .withColumn("tokens", F.col("n_tokens") * F.col("documents"))
                 .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    # One row per block: as many as the longest document has thousands of tokens.
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = histogram.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("documents_after"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_after"),
        F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    documents_longer = F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("documents_after")
    tokens_longer = F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("tokens_after")
    return (histogram.join(blocks, "block")
            .withColumn("documents_longer", documents_longer).withColumn("tokens_longer", tokens_longer)
            .select(F.col("n_tokens").alias("context_limit"), "documents", "documents_longer",
                    (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_fitting"), "tokens_longer",
                    "total_tokens", (F.col("total_tokens") - F.col("tokens_longer")
                                     + F.col("n_tokens") * F.col("documents_longer")).alias("truncated_tokens")))


def token_length_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram and totals of document lengths in tokens."""
    return length_histogram(encoded_lengths(corpus_table(spark, base_dir, "documents")))
